WITH
${draft_entries},
matchups AS (
    SELECT a.hero_id AS subject_hero_id, b.hero_id, count(*) AS games_played, count(*) FILTER (a.won) AS wins,
           (wins + 1) / (games_played + 2) AS smoothed_win_rate
    FROM picks a JOIN picks b ON a.match_id = b.match_id AND a.team <> b.team AND a.hero_id <> b.hero_id
    WHERE a.won IS NOT NULL
    GROUP BY 1, 2
)
SELECT *,
       (row_number() OVER (PARTITION BY subject_hero_id ORDER BY smoothed_win_rate, hero_id))::INTEGER AS counter_rank
FROM matchups
