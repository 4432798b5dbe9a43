WITH
${loaded_tables}
SELECT * FROM loaded_teams
