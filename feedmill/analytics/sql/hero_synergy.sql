WITH
${draft_entries},
decided AS (
    SELECT *, count(*) OVER (PARTITION BY hero_id) AS lineups, avg(won::INTEGER) OVER (PARTITION BY hero_id) AS win_rate
    FROM picks WHERE won IS NOT NULL
)
SELECT a.hero_id AS hero_low, b.hero_id AS hero_high, count(*) AS games, count(*) FILTER (a.won) AS wins,
       a.win_rate AS low_win_rate, b.win_rate AS high_win_rate,
       count(*) * (SELECT count(DISTINCT (match_id, team)) FROM decided) / (a.lineups * b.lineups) AS pick_lift
FROM decided a JOIN decided b ON a.match_id = b.match_id AND a.team = b.team AND a.hero_id < b.hero_id
GROUP BY a.hero_id, b.hero_id, a.win_rate, b.win_rate, a.lineups, b.lineups
