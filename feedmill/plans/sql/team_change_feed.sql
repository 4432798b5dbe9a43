WITH
${feed_rows}
SELECT n.team_id, if(o.team_id IS NULL, 'insert', 'update') AS change,
       [c.name FOR c IN [
           {name: 'losses', differs: o.losses IS DISTINCT FROM n.losses},
           {name: 'name', differs: o.name IS DISTINCT FROM n.name},
           {name: 'rating', differs: o.rating IS DISTINCT FROM n.rating},
           {name: 'wins', differs: o.wins IS DISTINCT FROM n.wins}
       ] IF c.differs OR o.team_id IS NULL] AS changed_columns,
       o.name AS old_name, n.name AS new_name, o.wins AS old_wins, n.wins AS new_wins,
       o.losses AS old_losses, n.losses AS new_losses, o.rating AS old_rating, n.rating AS new_rating
FROM new_teams n LEFT JOIN teams_dict o ON o.team_id = n.team_id
WHERE len(changed_columns) > 0
