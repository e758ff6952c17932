-- The earliest-received cleaned record of each company and document.
WITH cleaned AS (
    SELECT trim(regexp_replace(cnpj, '[^ -~]', '', 'g'), ' ') AS cnpj,
           trim(regexp_replace(tipo_socio, '[^ -~]', '', 'g'), ' ') AS tipo_socio,
           trim(regexp_replace(nome_socio, '[^ -~]', '', 'g'), ' ') AS nome_socio,
           trim(regexp_replace(documento_socio, '[^ -~]', '', 'g'), ' ') AS documento_socio,
           trim(regexp_replace(codigo_qualificacao_socio, '[^ -~]', '', 'g'), ' ') AS codigo_qualificacao_socio,
           CASE WHEN regexp_full_match(data_entrada_sociedade, '[0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     AND data_entrada_sociedade NOT LIKE '0000%'
                THEN try_strptime(replace(data_entrada_sociedade, '-', ''), '%Y%m%d')::DATE
           END AS data_entrada_sociedade,
           trim(regexp_replace(faixa_etaria, '[^ -~]', '', 'g'), ' ') AS faixa_etaria,
           trim(regexp_replace(pais, '[^ -~]', '', 'g'), ' ') AS pais,
           trim(regexp_replace(representante_legal, '[^ -~]', '', 'g'), ' ') AS representante_legal,
           trim(regexp_replace(nome_representante, '[^ -~]', '', 'g'), ' ') AS nome_representante,
           trim(regexp_replace(qualificacao_representante, '[^ -~]', '', 'g'), ' ') AS qualificacao_representante,
           source_file, source_pos, received_at
    FROM raw_socios
)
SELECT * FROM cleaned
QUALIFY row_number() OVER (PARTITION BY cnpj, documento_socio ORDER BY received_at, source_file, source_pos) = 1
