WITH RECURSIVE
${draft_entries},
subsets AS (
    SELECT match_id, team, [hero_id] AS hero_ids FROM picks
    UNION ALL
    SELECT match_id, team, list_append(hero_ids, hero_id)
    FROM subsets JOIN picks USING (match_id, team)
    WHERE hero_id > hero_ids[-1] AND len(hero_ids) < 5
),
total AS (SELECT count(DISTINCT (match_id, team)) AS all_lineups FROM picks)
SELECT hero_ids, len(hero_ids)::INTEGER AS set_size, count(*) AS lineups, count(*) / all_lineups AS support
FROM subsets, total
WHERE len(hero_ids) >= 2
GROUP BY hero_ids, all_lineups
HAVING count(*) >= 3 AND count(*) * 1000 >= all_lineups
