-- The gold figures, before and after, of the companies that gain partners.
WITH companies AS (
    SELECT * FROM silver_empresas WHERE data_processamento = (SELECT max(data_processamento) FROM silver_empresas)
),
partners AS (
    SELECT * FROM silver_socios WHERE data_processamento = (SELECT max(data_processamento) FROM silver_socios)
),
incoming AS (
    SELECT * REPLACE (trim(regexp_replace(documento_socio, '[^ -~]|[*]', '', 'g'), ' ') AS documento_socio,
                      trim(regexp_replace(pais, '[^ -~]|[*]', '', 'g'), ' ') AS pais)
    FROM bronze_socios
    WHERE cnpj IS NOT NULL AND nome_socio IS NOT NULL AND documento_socio IS NOT NULL
),
additions AS (
    SELECT * FROM incoming ANTI JOIN partners USING (cnpj, documento_socio)
    QUALIFY row_number() OVER (PARTITION BY cnpj, documento_socio ORDER BY data_ingestao, source_file, source_pos) = 1
),
members AS (
    SELECT cnpj, pais, true AS stored FROM partners
    UNION ALL
    SELECT cnpj, pais, false FROM additions
)
SELECT cnpj, (count(*) FILTER (stored))::INTEGER AS old_total, count(*)::INTEGER AS total_socios,
       count(*) FILTER (stored AND pais NOT IN ('BRASIL', 'BRA')) > 0 AS old_foreign,
       count(*) FILTER (pais NOT IN ('BRASIL', 'BRA')) > 0 AS flag_socio_estrangeiro,
       coalesce(cod_porte = '03', false) AND old_total > 1 AS old_target,
       coalesce(cod_porte = '03', false) AND total_socios > 1 AS doc_alvo
FROM companies JOIN members USING (cnpj)
GROUP BY cnpj, cod_porte
HAVING total_socios > old_total
