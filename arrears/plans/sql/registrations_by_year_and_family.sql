SELECT ano_inscricao AS ano,
       count(*) FILTER (WHERE family = 'IPTU') AS IPTU, count(*) FILTER (WHERE family = 'ISS') AS ISS,
       count(*) FILTER (WHERE family = 'Taxas') AS Taxas, count(*) FILTER (WHERE family = 'Multas') AS Multas,
       count(*) FILTER (WHERE family = 'ITBI') AS ITBI, count(*) FILTER (WHERE family IS NULL) AS other
FROM fact_types GROUP BY 1
