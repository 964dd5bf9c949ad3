SELECT DISTINCT nome AS name, tipo_pessoa, cpf_cnpj AS CPF_CNPJ FROM dim_devedores
WHERE id_devedor IN (SELECT fk_devedor FROM bridge)
