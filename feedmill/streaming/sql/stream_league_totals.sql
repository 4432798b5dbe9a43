WITH
${loaded_tables}
SELECT league_id, count(*) AS matches, count(*) FILTER (radiant_win) AS radiant_wins,
       count(*) FILTER (NOT radiant_win) AS dire_wins, coalesce(sum(duration), 0)::BIGINT AS total_duration
FROM loaded_summaries
GROUP BY league_id
