WITH
${loaded_tables}
SELECT hero_id, primary_attr, localized_name, counts.pro_ban, counts.pro_win, counts.pro_pick
FROM loaded_hero_counts AS counts LEFT JOIN heroes_dict USING (hero_id)
