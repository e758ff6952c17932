-- Each period in which a company's bronze attributes stayed the same.
WITH kept AS (
    SELECT *, row(razao_social, natureza_juridica, capital_social, cod_porte) AS state
    FROM bronze_empresas
    WHERE cnpj IS NOT NULL AND razao_social IS NOT NULL AND natureza_juridica IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cnpj, data_ingestao ORDER BY source_file, source_pos) = 1
),
marked AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY cnpj ORDER BY data_ingestao) AS differs FROM kept
),
numbered AS (
    SELECT *, (sum(differs::INTEGER) OVER (PARTITION BY cnpj ORDER BY data_ingestao))::INTEGER AS version_no
    FROM marked
)
SELECT cnpj, version_no, razao_social, natureza_juridica, capital_social, cod_porte, min(data_ingestao) AS valid_from,
       lead(min(data_ingestao)) OVER (PARTITION BY cnpj ORDER BY version_no) AS valid_to, count(*) AS loads
FROM numbered
GROUP BY cnpj, version_no, razao_social, natureza_juridica, capital_social, cod_porte
