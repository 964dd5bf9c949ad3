-- The staging and warehouse tables as common table expressions over the seven
-- feeds (DuckDB dialect).  Each report query below is appended to this prefix.
WITH
cert_first AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY numCDA ORDER BY line_no) AS rn FROM certificate_feed
    ) WHERE rn = 1
),
dt_names AS (
    SELECT nomnaturezadivida AS name, min(line_no) AS first_line FROM debt_type_feed GROUP BY 1
),
naturezas_divida AS (
    SELECT CAST(row_number() OVER (ORDER BY first_line) AS INTEGER) AS idNaturezaDivida,
           name AS nomNaturezaDivida
    FROM dt_names
),
debt_type_crosswalk AS (
    SELECT d.idNaturezadivida AS old_id, s.idNaturezaDivida AS new_id
    FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY idNaturezadivida ORDER BY line_no DESC) AS rn
                         FROM debt_type_feed) WHERE rn = 1) d
    JOIN naturezas_divida s ON d.nomnaturezadivida = s.nomNaturezaDivida
),
cda AS (
    SELECT c.numCDA,
           c.anoInscricao,
           CASE WHEN regexp_full_match(c.datCadastramento,
                     '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
                THEN CASE WHEN try_cast(replace(c.datCadastramento, 'T', ' ') AS TIMESTAMP) < TIMESTAMP '1980-01-01'
                          THEN TIMESTAMP '1980-01-01'
                          ELSE try_cast(replace(c.datCadastramento, 'T', ' ') AS TIMESTAMP) END
           END AS datCadastramento,
           x.new_id AS idNaturezaDivida,
           c.codSituacaoCDA,
           c.DatSituacao,
           c.codFaseCobranca,
           CASE WHEN regexp_full_match(c.ValSaldo, '-?[0-9]+(\.[0-9]+)?') THEN try_cast(c.ValSaldo AS DECIMAL(15, 2)) END
               AS ValSaldo
    FROM cert_first c LEFT JOIN debt_type_crosswalk x ON c.idNaturezaDivida = x.old_id
),
probabilidades AS (
    SELECT numCDA, probRecuperacao FROM (
        SELECT *, row_number() OVER (PARTITION BY numCDA ORDER BY line_no) AS rn FROM score_feed
    ) WHERE rn = 1
),
fatos_cdas AS (
    SELECT c.numCDA AS num_cda, c.anoInscricao AS ano_inscricao, c.datCadastramento AS data_cadastramento,
           c.DatSituacao AS data_situacao, c.ValSaldo AS valor_saldo, s.probRecuperacao AS prob_recuperacao,
           c.idNaturezaDivida AS fk_natureza, c.codSituacaoCDA AS fk_situacao
    FROM cda c LEFT JOIN probabilidades s ON c.numCDA = s.numCDA
    WHERE c.ValSaldo >= 0
),
dim_naturezas AS (
    SELECT idNaturezaDivida AS id_natureza, nomNaturezaDivida AS descricao_natureza FROM naturezas_divida
),
debt_types_folded AS (
    SELECT *, lower(strip_accents(descricao_natureza)) AS name_key FROM dim_naturezas
),
debt_types AS (
    SELECT d.id_natureza, d.descricao_natureza, d.name_key, g.group_name,
           CASE WHEN starts_with(d.name_key, 'iptu') THEN 'IPTU'
                WHEN starts_with(d.name_key, 'iss') THEN 'ISS'
                WHEN starts_with(d.name_key, 'taxa') THEN 'Taxas'
                WHEN starts_with(d.name_key, 'multa') THEN 'Multas'
                WHEN starts_with(d.name_key, 'itbi') THEN 'ITBI'
           END AS family
    FROM debt_types_folded d
    JOIN (SELECT name_key, arg_min(descricao_natureza, id_natureza) AS group_name
          FROM debt_types_folded GROUP BY name_key) g USING (name_key)
),
dim_situacoes AS (
    SELECT codSituacaoCDA AS id_situacao, nomSituacaoCDA AS descricao_situacao, tipoSituacao AS tipo_situacao
    FROM status_feed
),
statuses AS (
    SELECT *,
           CASE WHEN starts_with(k, 'cobranca')
                     OR k IN ('parcelada', 'leilao', 'arrematacao', 'negociada', 'parcelamento irregular')
                     THEN 'Em cobranca'
                WHEN starts_with(k, 'cancelada') OR k = 'migracao cancelamento' THEN 'Cancelada'
                WHEN starts_with(k, 'paga') OR k = 'migracao pagos' THEN 'Quitada'
           END AS status_group
    FROM (SELECT *, lower(strip_accents(descricao_situacao)) AS k FROM dim_situacoes)
),
pf_first AS (
    SELECT * EXCLUDE (rn), ltrim(numcpf, '0') AS tax_key FROM (
        SELECT *, row_number() OVER (PARTITION BY idpessoa ORDER BY line_no) AS rn FROM individual_feed
    ) WHERE rn = 1
),
devedores_pf AS (
    SELECT idpessoa AS idPessoa, descNome,
           CASE WHEN line_no = min(line_no) OVER (PARTITION BY tax_key) THEN numcpf END AS numCPF
    FROM pf_first
),
pj_first AS (
    SELECT * EXCLUDE (rn), ltrim(numCNPJ, '0') AS tax_key FROM (
        SELECT *, row_number() OVER (PARTITION BY idpessoa ORDER BY line_no) AS rn FROM company_feed
    ) WHERE rn = 1
),
devedores_pj AS (
    SELECT idpessoa AS idPessoa, descNome,
           CASE WHEN line_no = min(line_no) OVER (PARTITION BY tax_key) THEN numCNPJ END AS numCNPJ
    FROM pj_first
),
dim_devedores AS (
    SELECT idPessoa AS id_devedor, descNome AS nome, numCPF AS cpf_cnpj, 'PF' AS tipo_pessoa FROM devedores_pf
    UNION ALL
    SELECT idPessoa, descNome, numCNPJ, 'PJ' FROM devedores_pj
    WHERE idPessoa NOT IN (SELECT idPessoa FROM devedores_pf)
),
bridge AS (
    SELECT DISTINCT numCDA AS fk_cda, idPessoa AS fk_devedor FROM debtor_link_feed
    WHERE numCDA IN (SELECT num_cda FROM fatos_cdas) AND idPessoa IN (SELECT id_devedor FROM dim_devedores)
),
jun_cdas_devedores AS (
    SELECT row_number() OVER (ORDER BY fk_cda, fk_devedor) AS id_juncao, fk_cda, fk_devedor FROM bridge
),
fact_types AS (
    SELECT f.*, t.descricao_natureza, t.name_key, t.group_name, t.family
    FROM fatos_cdas f JOIN debt_types t ON f.fk_natureza = t.id_natureza
),
fact_types_statuses AS (
    SELECT f.*, s.descricao_situacao, s.status_group
    FROM fact_types f JOIN statuses s ON f.fk_situacao = s.id_situacao
)
