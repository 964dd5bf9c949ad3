, once AS (
    SELECT 'certificate_feed' AS feed, CAST(numCDA AS VARCHAR) AS key_value,
           hash(numCDA, anoInscricao, datCadastramento, idNaturezaDivida, codSituacaoCDA, DatSituacao, codFaseCobranca, ValSaldo) AS h
    FROM (SELECT DISTINCT ON (line_no) * FROM certificate_feed) WHERE numCDA IS NOT NULL
    UNION ALL
    SELECT 'score_feed', CAST(numCDA AS VARCHAR), hash(numCDA, probRecuperacao, versaoModelo)
    FROM (SELECT DISTINCT ON (line_no) * FROM score_feed) WHERE numCDA IS NOT NULL
    UNION ALL
    SELECT 'individual_feed', CAST(idpessoa AS VARCHAR), hash(idpessoa, descNome, numcpf)
    FROM (SELECT DISTINCT ON (line_no) * FROM individual_feed) WHERE idpessoa IS NOT NULL
    UNION ALL
    SELECT 'company_feed', CAST(idpessoa AS VARCHAR), hash(idpessoa, descNome, numCNPJ)
    FROM (SELECT DISTINCT ON (line_no) * FROM company_feed) WHERE idpessoa IS NOT NULL
    UNION ALL
    SELECT 'debt_type_feed', CAST(idNaturezadivida AS VARCHAR), hash(idNaturezadivida, nomnaturezadivida, descnaturezadivida)
    FROM (SELECT DISTINCT ON (line_no) * FROM debt_type_feed) WHERE idNaturezadivida IS NOT NULL
    UNION ALL
    SELECT 'status_feed', CAST(codSituacaoCDA AS VARCHAR),
           hash(codSituacaoCDA, nomSituacaoCDA, codSituacaoFiscal, codFaseCobranca, codExigibilidade, tipoSituacao)
    FROM status_feed WHERE codSituacaoCDA IS NOT NULL
    UNION ALL
    SELECT 'debtor_link_feed', CAST(numCDA AS VARCHAR) || ':' || CAST(idPessoa AS VARCHAR), hash(numCDA, idPessoa, tipoVinculo)
    FROM debtor_link_feed WHERE numCDA IS NOT NULL AND idPessoa IS NOT NULL
)
SELECT feed, key_value, count(*) AS rows, count(DISTINCT h) AS distinct_rows FROM once GROUP BY 1, 2 HAVING count(*) > 1
