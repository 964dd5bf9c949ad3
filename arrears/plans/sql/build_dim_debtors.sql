SELECT * FROM dim_devedores
