SELECT id_situacao, descricao_situacao, status_group FROM statuses
