-- The current partners, and the loaded partners whose key is new.
WITH partners AS (
    SELECT * FROM silver_socios WHERE data_processamento = (SELECT max(data_processamento) FROM silver_socios)
),
incoming AS (
    SELECT * REPLACE (trim(regexp_replace(documento_socio, '[^ -~]|[*]', '', 'g'), ' ') AS documento_socio,
                      trim(regexp_replace(pais, '[^ -~]|[*]', '', 'g'), ' ') AS pais)
    FROM bronze_socios
    WHERE cnpj IS NOT NULL AND nome_socio IS NOT NULL AND documento_socio IS NOT NULL
),
additions AS (
    SELECT * FROM incoming ANTI JOIN partners USING (cnpj, documento_socio)
    QUALIFY row_number() OVER (PARTITION BY cnpj, documento_socio ORDER BY data_ingestao, source_file, source_pos) = 1
)
SELECT cnpj, documento_socio, nome_socio, data_entrada_sociedade, pais, false AS inserted FROM partners
UNION ALL
SELECT cnpj, documento_socio, nome_socio, data_entrada_sociedade, pais, true FROM additions
