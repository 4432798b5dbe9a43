WITH
calls AS (
    SELECT *, row_number() OVER (PARTITION BY job_uid, table_name, request_id ORDER BY attempt_id) AS try
    FROM (SELECT DISTINCT * FROM http_attempts)
),
requests AS (
    SELECT job_uid, table_name, request_id, min(attempt_id) FILTER (try <= 3 AND status_code = 200) AS attempt_id
    FROM calls GROUP BY ALL
),
answers AS (
    SELECT requests.*, CASE json_type(TRY_CAST(body AS JSON))
        WHEN 'ARRAY' THEN json_extract(body, '$[*]') WHEN 'OBJECT' THEN [body::JSON] ELSE [] END AS elements
    FROM requests LEFT JOIN calls USING (attempt_id)
),
records AS (
    SELECT *, row_number() OVER (ORDER BY attempt_id, pos) AS arrival
    FROM (
        SELECT table_name, request_id, attempt_id, generate_subscripts(elements, 1) AS pos, unnest(elements) AS record
        FROM answers
    )
),
${judged_records},
table_keys (table_name_dwh, row_key) AS (
    SELECT table_name_dwh, row_key FROM latest JOIN feed_catalog USING (table_name)
    UNION SELECT 'teams_dict', team_id::VARCHAR FROM teams_dict
    UNION SELECT 'pro_players_dict', account_id::VARCHAR FROM pro_players_dict
    UNION SELECT 'leagues_dict', league_id::VARCHAR FROM leagues_dict
    UNION SELECT 'heroes_dict', hero_id::VARCHAR FROM heroes_dict
    UNION SELECT 'pro_matches_fact', match_id::VARCHAR FROM pro_matches_fact
    UNION SELECT 'matches_dim', match_id::VARCHAR FROM matches_dim
    UNION SELECT 'pro_players_heroes_dim', account_id || '/' || hero_id FROM pro_players_heroes_dim
)
SELECT table_name,
       (SELECT count(*) FROM answers a WHERE a.table_name = c.table_name) AS requests,
       (SELECT count(attempt_id) FROM answers a WHERE a.table_name = c.table_name) AS answered,
       (SELECT coalesce(sum(ceil(len(elements) / data_package_size)), 0)::BIGINT
        FROM answers a WHERE a.table_name = c.table_name) AS packages,
       (SELECT count(*) FROM judged j WHERE j.table_name = c.table_name) AS records,
       (SELECT count(reason) FROM judged j WHERE j.table_name = c.table_name) AS rejected,
       (SELECT count(*) FROM latest l WHERE l.table_name = c.table_name) AS keys_loaded,
       (SELECT count(*) FROM table_keys k WHERE k.table_name_dwh = c.table_name_dwh) AS table_rows
FROM feed_catalog c
