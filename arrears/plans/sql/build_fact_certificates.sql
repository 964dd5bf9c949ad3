SELECT * FROM fatos_cdas
