-- The current companies after each one's newest complete bronze row has replaced it.
WITH companies AS (
    SELECT * FROM silver_empresas WHERE data_processamento = (SELECT max(data_processamento) FROM silver_empresas)
),
incoming AS (
    SELECT cnpj, razao_social, natureza_juridica, coalesce(capital_social, 0) AS capital_social, cod_porte
    FROM bronze_empresas
    WHERE cnpj IS NOT NULL AND razao_social IS NOT NULL AND natureza_juridica IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cnpj ORDER BY data_ingestao DESC, source_file DESC, source_pos DESC) = 1
)
SELECT i.*,
       CASE WHEN c.cnpj IS NULL THEN 'inserted'
            WHEN i.razao_social = c.razao_social AND i.natureza_juridica = c.natureza_juridica
                 AND i.capital_social = c.capital_social AND i.cod_porte IS NOT DISTINCT FROM c.cod_porte
            THEN 'unchanged' ELSE 'updated' END AS action
FROM incoming i LEFT JOIN companies c ON i.cnpj = c.cnpj
UNION ALL
SELECT cnpj, razao_social, natureza_juridica, capital_social, cod_porte, 'untouched'
FROM companies ANTI JOIN incoming USING (cnpj)
