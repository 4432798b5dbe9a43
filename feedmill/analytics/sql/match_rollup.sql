SELECT grouping(tier, patch, region)::INTEGER AS rolled_up, tier, patch, region, count(*) AS matches,
       count(DISTINCT f.league_id) AS leagues, avg(radiant_win::INTEGER) AS radiant_win_rate,
       avg(duration) AS avg_duration, median(duration::DOUBLE) AS median_duration
FROM pro_matches_fact f
LEFT JOIN matches_dim m ON m.match_id = f.match_id
LEFT JOIN leagues_dict l ON l.league_id = f.league_id
GROUP BY CUBE (tier, patch, region)
HAVING count(*) > 0
