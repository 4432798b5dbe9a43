WITH
${staged_ratings},
mondays AS (
    SELECT unnest(generate_series(DATE '2023-12-18', DATE '2024-03-18', INTERVAL 7 DAYS))::DATE AS snapshot_date
),
standing AS (
    SELECT snapshot_date, team_id, arg_max(rating, arrival) AS rating, max(load_date) AS seen_at
    FROM mondays JOIN ratings ON load_date < snapshot_date
    GROUP BY snapshot_date, team_id
)
SELECT *, rank() OVER (PARTITION BY snapshot_date ORDER BY rating DESC) AS rating_rank FROM standing
