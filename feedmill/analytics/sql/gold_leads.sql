-- One row per known gold lead of a match with a result.
leads AS (
    SELECT *
    FROM (
        SELECT match_id, radiant_win, radiant_xp_adv, unnest(radiant_gold_adv) AS gold,
               (generate_subscripts(radiant_gold_adv, 1) - 1)::INTEGER AS game_minute
        FROM matches_dim JOIN pro_matches_fact USING (match_id)
    )
    WHERE radiant_win IS NOT NULL AND gold IS NOT NULL
)
