WITH
pools AS (
    SELECT team_id, account_id, hero_id, games
    FROM pro_players_heroes_dim JOIN pro_players_dict USING (account_id)
    WHERE games > 0
),
per_hero AS (
    SELECT team_id, hero_id, sum(games) AS played, count(*) AS played_by,
           sum(games) / sum(sum(games)) OVER (PARTITION BY team_id) AS share
    FROM pools GROUP BY 1, 2
)
SELECT t.team_id, name AS team_name,
       (SELECT count(DISTINCT account_id) FROM pools WHERE pools.team_id = t.team_id) AS players,
       count(*) AS heroes, sum(played)::BIGINT AS games, count(*) FILTER (played_by >= 2) AS shared_heroes,
       list(hero_id ORDER BY played DESC, hero_id)[:5] AS top_heroes, sum(share * share) AS concentration
FROM per_hero h JOIN teams_dict t ON t.team_id = h.team_id
GROUP BY t.team_id, name
