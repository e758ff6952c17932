-- Each bronze row that silver leaves out, and why.
WITH checked AS (
    SELECT 'bronze_empresas' AS table_name, data_ingestao, source_file, source_pos, cnpj, '' AS document,
           CASE WHEN cnpj IS NULL THEN 'null_cnpj' WHEN razao_social IS NULL THEN 'null_name'
                WHEN natureza_juridica IS NULL THEN 'null_nature' END AS gap
    FROM bronze_empresas
    UNION ALL
    SELECT 'bronze_socios', data_ingestao, source_file, source_pos, cnpj,
           trim(regexp_replace(documento_socio, '[^ -~]|[*]', '', 'g'), ' '),
           CASE WHEN cnpj IS NULL THEN 'null_cnpj' WHEN nome_socio IS NULL THEN 'null_name'
                WHEN documento_socio IS NULL THEN 'null_document' END
    FROM bronze_socios
)
SELECT table_name, data_ingestao, source_file, source_pos, cnpj, coalesce(gap, 'superseded') AS reason
FROM checked
QUALIFY gap IS NOT NULL
     OR row_number() OVER (PARTITION BY table_name, cnpj, document, gap
                           ORDER BY data_ingestao, source_file, source_pos) > 1
