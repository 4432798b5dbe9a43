WITH
${loaded_tables}
SELECT loaded_hero_names.*, pro_ban, pro_win, pro_pick
FROM loaded_hero_names LEFT JOIN heroes_dict USING (hero_id)
