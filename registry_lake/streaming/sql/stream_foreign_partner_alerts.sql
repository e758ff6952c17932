-- The first foreign record of each partner at a company that had no foreign partner.
WITH companies AS (
    SELECT * FROM silver_empresas WHERE data_processamento = (SELECT max(data_processamento) FROM silver_empresas)
),
partners AS (
    SELECT * FROM silver_socios WHERE data_processamento = (SELECT max(data_processamento) FROM silver_socios)
),
cleaned AS (
    SELECT * REPLACE (trim(regexp_replace(cnpj, '[^ -~]', '', 'g'), ' ') AS cnpj) FROM raw_socios
),
arriving AS (
    SELECT * REPLACE (trim(regexp_replace(documento_socio, '[^ -~]|[*]', '', 'g'), ' ') AS documento_socio,
                      trim(regexp_replace(pais, '[^ -~]|[*]', '', 'g'), ' ') AS pais)
    FROM cleaned
    WHERE cnpj IS NOT NULL AND nome_socio IS NOT NULL AND documento_socio IS NOT NULL
)
SELECT cnpj, documento_socio, razao_social, pais, received_at
FROM arriving JOIN companies USING (cnpj)
WHERE pais NOT IN ('BRASIL', 'BRA') AND cnpj NOT IN (SELECT cnpj FROM partners WHERE pais NOT IN ('BRASIL', 'BRA'))
QUALIFY row_number() OVER (PARTITION BY cnpj, documento_socio ORDER BY received_at, source_file, source_pos) = 1
