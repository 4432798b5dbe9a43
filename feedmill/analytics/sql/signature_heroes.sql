SELECT account_id, (row_number() OVER most_played)::INTEGER AS hero_rank, hero_id, games, wins,
       games / sum(games) OVER (PARTITION BY account_id) AS game_share, nick, localized_name AS hero_name
FROM pro_players_heroes_dim LEFT JOIN pro_players_dict USING (account_id) LEFT JOIN heroes_dict USING (hero_id)
WHERE games > 0
WINDOW most_played AS (PARTITION BY account_id ORDER BY games DESC, wins DESC NULLS LAST, hero_id)
QUALIFY hero_rank <= 3
