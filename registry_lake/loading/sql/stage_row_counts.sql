-- The rows that each stage of a run over the raw records reads, offers and writes.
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
totals AS (
    SELECT (SELECT count(*) FROM trimmed) AS raw_companies, (SELECT count(*) FROM complete) AS complete_companies,
           (SELECT count(*) FROM companies) AS kept_companies, (SELECT count(*) FROM cleaned) AS raw_partners,
           (SELECT count(*) FROM loaded) AS loaded_partners, (SELECT count(*) FROM unmasked) AS complete_partners,
           (SELECT count(*) FROM partners) AS kept_partners
)
SELECT 'bronze_companies' AS stage, raw_companies AS rows_read, raw_companies AS rows_offered,
       raw_companies AS rows_written
FROM totals
UNION ALL SELECT 'bronze_partners', raw_partners, raw_partners, loaded_partners FROM totals
UNION ALL SELECT 'silver_companies', raw_companies, complete_companies, kept_companies FROM totals
UNION ALL SELECT 'silver_partners', loaded_partners, complete_partners, kept_partners FROM totals
UNION ALL SELECT 'gold_companies', kept_companies + kept_partners, kept_companies, kept_companies FROM totals
