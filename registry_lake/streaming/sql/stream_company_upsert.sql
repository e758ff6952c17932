-- Each company's latest-received name and size.
WITH trimmed AS (
    SELECT regexp_replace(cnpj, '^[\t-\r\x1c- \x85\xa0]+|[\t-\r\x1c- \x85\xa0]+$', '', 'g') AS cnpj,
           regexp_replace(razao_social, '^[\t-\r\x1c- \x85\xa0]+|[\t-\r\x1c- \x85\xa0]+$', '', 'g') AS razao_social,
           regexp_replace(cod_porte, '^[\t-\r\x1c- \x85\xa0]+|[\t-\r\x1c- \x85\xa0]+$', '', 'g') AS cod_porte,
           received_at, source_file, source_pos
    FROM raw_empresas
)
SELECT cnpj, razao_social, cod_porte, min(received_at) OVER (PARTITION BY cnpj) AS first_received,
       received_at AS last_received
FROM trimmed
WHERE cnpj IS NOT NULL AND razao_social IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cnpj ORDER BY received_at DESC, source_file DESC, source_pos DESC) = 1
