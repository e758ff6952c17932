-- Market totals by size label and legal nature, with subtotals.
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
SELECT CASE grouping(porte_descricao, natureza_juridica)
           WHEN 0 THEN 'size_nature' WHEN 1 THEN 'size' WHEN 2 THEN 'nature' ELSE 'all' END AS grain,
       porte_descricao, natureza_juridica, count(*) AS companies, sum(total_socios)::BIGINT AS partners,
       count(*) FILTER (doc_alvo) AS targets, count(*) FILTER (flag_socio_estrangeiro) AS with_foreign,
       sum(capital_social) AS total_capital
FROM figures
GROUP BY CUBE (porte_descricao, natureza_juridica)
HAVING count(*) > 0
