-- Gold from all bronze rows (run 1), compared with gold from all but the oldest load (run 2).
WITH runs AS (
    SELECT unnest([1, 2]) AS run, (
        SELECT min(data_ingestao)
        FROM (SELECT data_ingestao FROM bronze_empresas UNION ALL SELECT data_ingestao FROM bronze_socios)
    ) AS withdrawn
),
companies AS (
    SELECT run, cnpj, razao_social, coalesce(capital_social, 0) AS capital_social, cod_porte
    FROM bronze_empresas JOIN runs ON run = 1 OR data_ingestao <> withdrawn
    WHERE cnpj IS NOT NULL AND razao_social IS NOT NULL AND natureza_juridica IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run, cnpj ORDER BY data_ingestao, source_file, source_pos) = 1
),
partners AS (
    SELECT run, cnpj, trim(regexp_replace(pais, '[^ -~]|[*]', '', 'g'), ' ') AS pais
    FROM bronze_socios JOIN runs ON run = 1 OR data_ingestao <> withdrawn
    WHERE cnpj IS NOT NULL AND nome_socio IS NOT NULL AND documento_socio IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run, cnpj, trim(regexp_replace(documento_socio, '[^ -~]|[*]', '', 'g'), ' ')
        ORDER BY data_ingestao, source_file, source_pos
    ) = 1
),
gold AS (
    SELECT c.run, c.cnpj, razao_social, capital_social,
           count(p.cnpj)::INTEGER AS total_socios,
           coalesce(bool_or(pais NOT IN ('BRASIL', 'BRA')), false) AS flag_socio_estrangeiro,
           coalesce(any_value(cod_porte) = '03', false) AND count(p.cnpj) > 1 AS doc_alvo
    FROM companies c LEFT JOIN partners p ON c.run = p.run AND c.cnpj = p.cnpj
    GROUP BY ALL
)
SELECT a.cnpj,
       CASE WHEN b.cnpj IS NULL THEN 'removed'
            WHEN (a.razao_social, a.capital_social, a.total_socios, a.flag_socio_estrangeiro, a.doc_alvo)
               = (b.razao_social, b.capital_social, b.total_socios, b.flag_socio_estrangeiro, b.doc_alvo)
            THEN 'unchanged'
            ELSE 'changed' END AS action,
       b.razao_social, b.capital_social, b.total_socios, b.flag_socio_estrangeiro, b.doc_alvo
FROM gold a LEFT JOIN gold b ON a.cnpj = b.cnpj AND b.run = 2
WHERE a.run = 1
