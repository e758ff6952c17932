-- The oldest complete bronze row of each company and unmasked document.
WITH incoming AS (
    SELECT * REPLACE (trim(regexp_replace(documento_socio, '[^ -~]|[*]', '', 'g'), ' ') AS documento_socio,
                      trim(regexp_replace(pais, '[^ -~]|[*]', '', 'g'), ' ') AS pais)
    FROM bronze_socios
    WHERE cnpj IS NOT NULL AND nome_socio IS NOT NULL AND documento_socio IS NOT NULL
)
SELECT * EXCLUDE (data_ingestao, source_file, source_pos),
       TIMESTAMP '2025-01-15 12:00:00' AS data_processamento, '2025_01' AS load_month
FROM incoming
QUALIFY row_number() OVER (PARTITION BY cnpj, documento_socio ORDER BY data_ingestao, source_file, source_pos) = 1
