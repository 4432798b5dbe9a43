WITH
${gold_leads},
moves AS (
    SELECT *, lag(nullif(sign(ahead), 0) IGNORE NULLS) OVER minutes AS sign_before,
           min(ahead) OVER (minutes ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS least_to_come
    FROM (SELECT *, if(radiant_win, gold, -gold) AS ahead FROM leads)
    WINDOW minutes AS (PARTITION BY match_id ORDER BY game_minute)
)
SELECT match_id, (count(*) FILTER (sign(ahead) * sign_before < 0))::INTEGER AS lead_changes,
       greatest(-min(ahead), 0) AS max_deficit,
       first(game_minute ORDER BY ahead, game_minute) FILTER (ahead < 0) AS deficit_minute,
       min(game_minute) FILTER (least_to_come > 0) AS decided_minute
FROM moves
GROUP BY match_id
