-- The unflagged companies that have named foreign partners without a document.
WITH companies AS (
    SELECT * FROM bronze_empresas
    WHERE cnpj IS NOT NULL AND razao_social IS NOT NULL AND natureza_juridica IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cnpj ORDER BY data_ingestao, source_file, source_pos) = 1
),
named AS (
    SELECT * REPLACE (trim(regexp_replace(documento_socio, '[^ -~]|[*]', '', 'g'), ' ') AS documento_socio,
                      trim(regexp_replace(pais, '[^ -~]|[*]', '', 'g'), ' ') AS pais)
    FROM bronze_socios
    WHERE cnpj IS NOT NULL AND nome_socio IS NOT NULL
),
partners AS (
    SELECT * FROM named
    WHERE documento_socio IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cnpj, documento_socio ORDER BY data_ingestao, source_file, source_pos) = 1
),
dropped AS (
    SELECT cnpj, count(DISTINCT nome_socio) AS dropped_partners, min(pais) AS first_country
    FROM named
    WHERE documento_socio IS NULL AND pais NOT IN ('BRASIL', 'BRA')
    GROUP BY cnpj
)
SELECT cnpj, razao_social, (SELECT count(*)::INTEGER FROM partners p WHERE p.cnpj = c.cnpj) AS total_socios,
       dropped_partners, first_country
FROM companies c JOIN dropped USING (cnpj)
WHERE cnpj NOT IN (SELECT cnpj FROM partners WHERE pais NOT IN ('BRASIL', 'BRA'))
