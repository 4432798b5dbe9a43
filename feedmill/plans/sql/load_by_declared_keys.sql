WITH
${staged_objects},
candidates AS (
    SELECT *, if(table_name = 'heroes_matchups', integers['hero_id'], request_id) AS key_value,
           if(table_name = 'heroes_matchups', 'games_played', 'games') AS games_field
    FROM objects
    WHERE table_name IN ('pro_players_heroes', 'heroes_matchups')
)
SELECT table_name, key_value, integers['hero_id'] AS hero_id, integers[games_field] AS games, integers['wins'] AS wins,
       count(*) OVER (PARTITION BY table_name, key_value) - 1 AS overwritten
FROM candidates
WHERE key_value IS NOT NULL
  AND len([n FOR n IN ['hero_id', games_field, 'wins'] IF (record ->> n) IS NOT NULL AND integers[n] IS NULL]) = 0
QUALIFY row_number() OVER (PARTITION BY table_name, key_value ORDER BY arrival DESC) = 1
