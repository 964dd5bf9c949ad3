SELECT * FROM devedores_pf
