WITH
${staged_objects},
pulls AS (
    SELECT integers['account_id'] AS account_id, integers['team_id'] AS team_id, load_date
    FROM objects
    WHERE table_name = 'pro_players' AND load_date IS NOT NULL AND account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id, load_date ORDER BY arrival DESC) = 1
),
periods AS (
    SELECT account_id, team_id, min(load_date) AS valid_from, count(*) AS sightings
    FROM (
        SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY load_date)
                - row_number() OVER (PARTITION BY account_id, team_id ORDER BY load_date) AS stay
        FROM pulls
    )
    GROUP BY account_id, team_id, stay
)
SELECT account_id, valid_from, lead(valid_from) OVER (PARTITION BY account_id ORDER BY valid_from) AS valid_to, team_id,
       valid_to IS NULL AS is_current, sightings
FROM periods
