"""Analytics tables for matches, teams, heroes and players."""
