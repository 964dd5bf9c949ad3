SELECT * FROM devedores_pj
