WITH
placed AS (
    SELECT *, row_number() OVER (ORDER BY start_time NULLS LAST, match_id) - 1 AS pos, count(*) OVER () AS n_rows
    FROM pro_matches_fact
)
SELECT pos // 64 AS package_number, (n_rows + 63) // 64 AS packages_total, count(*) AS n_records,
       list(match_id ORDER BY pos) AS match_ids, min(start_time) AS first_start_time, max(start_time) AS last_start_time
FROM placed
GROUP BY 1, 2
