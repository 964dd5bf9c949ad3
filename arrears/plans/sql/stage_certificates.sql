SELECT * FROM cda
