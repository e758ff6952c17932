-- The raw values that do not convert.
WITH numbers AS (
    SELECT field_name, raw_value, received_at,
           regexp_replace(raw_value, '^[\t-\r\x1c- \x85\xa0]+|[\t-\r\x1c- \x85\xa0]+$', '', 'g') AS numeral
    FROM raw_empresas
    UNPIVOT (raw_value FOR field_name IN (natureza_juridica, qualificacao_responsavel, capital_social))
),
outcomes AS (
    SELECT field_name, raw_value, received_at,
           CASE WHEN regexp_full_match(numeral, '[+-]?[0-9]+') THEN TRY_CAST(numeral AS INTEGER) END IS NULL AS fails
    FROM numbers WHERE field_name <> 'capital_social'
    UNION ALL
    SELECT field_name, raw_value, received_at,
           CASE WHEN regexp_full_match(numeral, '[+-]?([0-9]+[.,]?[0-9]*|[.,][0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(replace(numeral, ',', '.') AS DECIMAL(20, 2)) END IS NULL
    FROM numbers WHERE field_name = 'capital_social'
    UNION ALL
    SELECT 'data_entrada_sociedade', data_entrada_sociedade, received_at,
           CASE WHEN regexp_full_match(data_entrada_sociedade, '[0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     AND data_entrada_sociedade NOT LIKE '0000%'
                THEN try_strptime(replace(data_entrada_sociedade, '-', ''), '%Y%m%d')::DATE END IS NULL
    FROM raw_socios WHERE data_entrada_sociedade IS NOT NULL
)
SELECT field_name, raw_value, count(*) AS row_count, min(received_at) AS first_received
FROM outcomes
WHERE fails
GROUP BY field_name, raw_value
