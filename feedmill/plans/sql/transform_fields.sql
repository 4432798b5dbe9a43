WITH
${staged_objects}
SELECT package_id, pos, integers['account_id'] AS account_id, strings['name'] AS name,
       nullif(trim(strings['personaname'], ' '), '') AS nick, nullif(integers['team_id'], 0) AS team_id,
       CASE WHEN regexp_full_match(strings['full_history_time'], '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z')
            THEN try_strptime(strings['full_history_time'], '%Y-%m-%dT%H:%M:%S.%gZ') END AS full_history_time
FROM objects
WHERE table_name = 'pro_players'
