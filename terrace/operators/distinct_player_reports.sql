SELECT DISTINCT * FROM player_views
