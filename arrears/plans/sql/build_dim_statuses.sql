SELECT * FROM dim_situacoes
