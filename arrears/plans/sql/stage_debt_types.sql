SELECT * FROM naturezas_divida
