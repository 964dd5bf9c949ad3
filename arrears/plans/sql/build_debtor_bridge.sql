SELECT * FROM jun_cdas_devedores
