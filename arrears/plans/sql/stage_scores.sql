SELECT * FROM probabilidades
