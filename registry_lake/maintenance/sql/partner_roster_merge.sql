-- Each stored or newly listed partner, and what its company's latest list does to it.
WITH partners AS (
    SELECT * FROM silver_socios WHERE data_processamento = (SELECT max(data_processamento) FROM silver_socios)
),
incoming AS (
    SELECT * REPLACE (trim(regexp_replace(documento_socio, '[^ -~]|[*]', '', 'g'), ' ') AS documento_socio,
                      trim(regexp_replace(pais, '[^ -~]|[*]', '', 'g'), ' ') AS pais)
    FROM bronze_socios
    WHERE cnpj IS NOT NULL AND nome_socio IS NOT NULL AND documento_socio IS NOT NULL
),
latest AS (
    SELECT * FROM incoming QUALIFY data_ingestao = max(data_ingestao) OVER (PARTITION BY cnpj)
),
lists AS (
    SELECT cnpj, documento_socio, nome_socio, codigo_qualificacao_socio, pais FROM latest
    QUALIFY row_number() OVER (PARTITION BY cnpj, documento_socio ORDER BY source_file, source_pos) = 1
)
SELECT l.*,
       CASE WHEN p.cnpj IS NULL THEN 'inserted'
            WHEN l.nome_socio = p.nome_socio AND l.pais IS NOT DISTINCT FROM p.pais
                 AND l.codigo_qualificacao_socio IS NOT DISTINCT FROM p.codigo_qualificacao_socio
            THEN 'unchanged' ELSE 'updated' END AS action
FROM lists l LEFT JOIN partners p ON l.cnpj = p.cnpj AND l.documento_socio = p.documento_socio
UNION ALL
SELECT cnpj, documento_socio, nome_socio, codigo_qualificacao_socio, pais,
       CASE WHEN cnpj IN (SELECT cnpj FROM lists) THEN 'deleted' ELSE 'untouched' END
FROM partners ANTI JOIN lists USING (cnpj, documento_socio)
