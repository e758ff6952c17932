-- Twenty-five companies of each combination of the flags, drawn by hash.
WITH companies AS (
    SELECT * FROM silver_empresas WHERE data_processamento = (SELECT max(data_processamento) FROM silver_empresas)
),
partners AS (
    SELECT * FROM silver_socios WHERE data_processamento = (SELECT max(data_processamento) FROM silver_socios)
),
figures AS (
    SELECT c.*,
           count(p.cnpj)::INTEGER AS total_socios,
           coalesce(bool_or(pais NOT IN ('BRASIL', 'BRA')), false) AS flag_socio_estrangeiro,
           coalesce(any_value(c.cod_porte) = '03', false) AND count(p.cnpj) > 1 AS doc_alvo
    FROM companies c LEFT JOIN partners p ON c.cnpj = p.cnpj
    GROUP BY ALL
)
SELECT cnpj, flag_socio_estrangeiro, doc_alvo, count(*) OVER stratum AS stratum_size,
       stratum_size / least(stratum_size, 25) AS weight
FROM figures
WINDOW stratum AS (PARTITION BY flag_socio_estrangeiro, doc_alvo)
QUALIFY row_number() OVER (stratum ORDER BY sha256('audit:' || cnpj)) <= 25
