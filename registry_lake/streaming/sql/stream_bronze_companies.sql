-- Every raw company record, trimmed and typed.
WITH trimmed AS (
    SELECT regexp_replace(cnpj, '^[\t-\r\x1c- \x85\xa0]+|[\t-\r\x1c- \x85\xa0]+$', '', 'g') AS cnpj,
           regexp_replace(razao_social, '^[\t-\r\x1c- \x85\xa0]+|[\t-\r\x1c- \x85\xa0]+$', '', 'g') AS razao_social,
           regexp_replace(natureza_juridica, '^[\t-\r\x1c- \x85\xa0]+|[\t-\r\x1c- \x85\xa0]+$', '', 'g') AS nature,
           regexp_replace(qualificacao_responsavel, '^[\t-\r\x1c- \x85\xa0]+|[\t-\r\x1c- \x85\xa0]+$', '', 'g') AS duty,
           regexp_replace(capital_social, '^[\t-\r\x1c- \x85\xa0]+|[\t-\r\x1c- \x85\xa0]+$', '', 'g') AS capital,
           regexp_replace(cod_porte, '^[\t-\r\x1c- \x85\xa0]+|[\t-\r\x1c- \x85\xa0]+$', '', 'g') AS cod_porte,
           received_at, source_file, source_pos
    FROM raw_empresas
)
SELECT cnpj, razao_social,
       CASE WHEN regexp_full_match(nature, '[+-]?[0-9]+') THEN TRY_CAST(nature AS INTEGER) END AS natureza_juridica,
       CASE WHEN regexp_full_match(duty, '[+-]?[0-9]+') THEN TRY_CAST(duty AS INTEGER) END AS qualificacao_responsavel,
       CASE WHEN regexp_full_match(capital, '[+-]?([0-9]+[.,]?[0-9]*|[.,][0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(replace(capital, ',', '.') AS DECIMAL(20, 2)) END AS capital_social,
       cod_porte, source_file, source_pos, received_at AS data_ingestao, strftime(received_at, '%Y_%m') AS load_month
FROM trimmed
