-- One row per draft entry, and one per distinct hero of a lineup.
entries AS (
    SELECT match_id, patch, radiant_win, unnest(picks_bans, recursive := true)
    FROM matches_dim LEFT JOIN pro_matches_fact USING (match_id)
),
picks AS (
    SELECT DISTINCT match_id, patch, team, hero_id, radiant_win = (team = 0) AS won
    FROM entries
    WHERE is_pick AND team IN (0, 1) AND hero_id IS NOT NULL
)
