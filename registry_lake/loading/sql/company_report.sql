-- The final report, from raw records.
WITH trimmed AS (
    SELECT regexp_replace(cnpj, '^[\t-\r\x1c- \x85\xa0]+|[\t-\r\x1c- \x85\xa0]+$', '', 'g') AS cnpj,
           regexp_replace(natureza_juridica, '^[\t-\r\x1c- \x85\xa0]+|[\t-\r\x1c- \x85\xa0]+$', '', 'g') AS nature,
           regexp_replace(cod_porte, '^[\t-\r\x1c- \x85\xa0]+|[\t-\r\x1c- \x85\xa0]+$', '', 'g') AS cod_porte,
           razao_social, received_at, source_file, source_pos
    FROM raw_empresas
),
complete AS (
    SELECT * FROM trimmed
    WHERE cnpj IS NOT NULL AND razao_social IS NOT NULL
      AND regexp_full_match(nature, '[+-]?[0-9]+') AND TRY_CAST(nature AS INTEGER) IS NOT NULL
),
companies AS (
    SELECT * FROM complete
    QUALIFY row_number() OVER (PARTITION BY cnpj ORDER BY received_at, source_file, source_pos) = 1
),
cleaned AS (
    SELECT * REPLACE (trim(regexp_replace(cnpj, '[^ -~]', '', 'g'), ' ') AS cnpj,
                      trim(regexp_replace(documento_socio, '[^ -~]', '', 'g'), ' ') AS documento_socio)
    FROM raw_socios
),
loaded AS (
    SELECT * FROM cleaned
    QUALIFY row_number() OVER (
        PARTITION BY cnpj, documento_socio ORDER BY received_at, source_file, source_pos
    ) = 1
),
unmasked AS (
    SELECT * REPLACE (trim(regexp_replace(documento_socio, '[^ -~]|[*]', '', 'g'), ' ') AS documento_socio,
                      trim(regexp_replace(pais, '[^ -~]|[*]', '', 'g'), ' ') AS pais)
    FROM loaded
    WHERE cnpj IS NOT NULL AND nome_socio IS NOT NULL AND documento_socio IS NOT NULL
),
partners AS (
    SELECT * FROM unmasked
    QUALIFY row_number() OVER (PARTITION BY cnpj, documento_socio ORDER BY received_at, source_file, source_pos) = 1
),
figures AS (
    SELECT c.*,
           count(p.cnpj)::INTEGER AS total_socios,
           coalesce(bool_or(pais NOT IN ('BRASIL', 'BRA')), false) AS flag_socio_estrangeiro,
           coalesce(any_value(c.cod_porte) = '03', false) AND count(p.cnpj) > 1 AS doc_alvo
    FROM companies c LEFT JOIN partners p ON c.cnpj = p.cnpj
    GROUP BY ALL
)
SELECT cnpj, total_socios AS qtde_socios, flag_socio_estrangeiro, doc_alvo FROM figures
