-- The final report, from the bronze tables.
WITH companies AS (
    SELECT * FROM bronze_empresas
    WHERE cnpj IS NOT NULL AND razao_social IS NOT NULL AND natureza_juridica IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cnpj ORDER BY data_ingestao, source_file, source_pos) = 1
),
incoming AS (
    SELECT * REPLACE (trim(regexp_replace(documento_socio, '[^ -~]|[*]', '', 'g'), ' ') AS documento_socio,
                      trim(regexp_replace(pais, '[^ -~]|[*]', '', 'g'), ' ') AS pais)
    FROM bronze_socios
    WHERE cnpj IS NOT NULL AND nome_socio IS NOT NULL AND documento_socio IS NOT NULL
),
partners AS (
    SELECT * FROM incoming
    QUALIFY row_number() OVER (PARTITION BY cnpj, documento_socio ORDER BY data_ingestao, source_file, source_pos) = 1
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
