-- Each current company's partner count and flags.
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
SELECT cnpj, razao_social, capital_social, total_socios, flag_socio_estrangeiro, doc_alvo,
       TIMESTAMP '2025-01-15 12:00:00' AS data_analise, '2025_01' AS load_month
FROM figures
