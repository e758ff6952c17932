-- Each partner of at least two listed companies.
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
SELECT documento_socio, nome_socio, count(*) AS companies, count(*) FILTER (doc_alvo) AS targets,
       sum(capital_social) AS total_capital, first(cnpj ORDER BY capital_social DESC, cnpj) AS largest_cnpj,
       min(data_entrada_sociedade) AS first_entry
FROM partners JOIN figures USING (cnpj)
WHERE documento_socio <> '' AND nome_socio <> ''
GROUP BY documento_socio, nome_socio
HAVING count(*) >= 2
