SELECT * FROM dim_naturezas
