WITH
all_rows (table_name, cells) AS (
    SELECT 'teams_dict', to_json(t) FROM teams_dict t
    UNION ALL SELECT 'pro_players_dict', to_json(t) FROM pro_players_dict t
    UNION ALL SELECT 'leagues_dict', to_json(t) FROM leagues_dict t
    UNION ALL SELECT 'heroes_dict', to_json(t) FROM heroes_dict t
    UNION ALL SELECT 'pro_matches_fact', to_json(t) FROM pro_matches_fact t
    UNION ALL SELECT 'matches_dim', to_json(t) FROM matches_dim t
    UNION ALL SELECT 'pro_players_heroes_dim', to_json(t) FROM pro_players_heroes_dim t
),
all_cells AS (
    SELECT table_name, column_name, data_type, cells, cells ->> column_name AS cell
    FROM information_schema.columns LEFT JOIN all_rows USING (table_name)
    WHERE regexp_matches(table_name, '_(dict|dim|fact)$')
)
SELECT table_name, column_name, count(cells) AS n_rows, count(cells) - count(cell) AS n_null,
       if(data_type LIKE '%[]', NULL, count(DISTINCT cell)) AS n_distinct,
       min(CASE WHEN data_type = 'BIGINT' THEN cell::BIGINT END) AS min_integer,
       max(CASE WHEN data_type = 'BIGINT' THEN cell::BIGINT END) AS max_integer,
       max(CASE WHEN data_type = 'VARCHAR' THEN length(cell)
                WHEN data_type LIKE '%[]' THEN json_array_length(cell)::BIGINT END) AS max_length
FROM all_cells
GROUP BY table_name, column_name, data_type
