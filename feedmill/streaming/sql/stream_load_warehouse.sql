${load_pro_players}
