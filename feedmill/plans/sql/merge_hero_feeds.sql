WITH
${feed_rows}
SELECT *, new_heroes.hero_id IS NOT NULL AS in_heroes, new_hero_stats.hero_id IS NOT NULL AS in_hero_stats
FROM new_heroes FULL JOIN new_hero_stats USING (hero_id)
