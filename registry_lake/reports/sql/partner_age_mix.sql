-- Personal partners by size label and age band.
WITH companies AS (
    SELECT * FROM silver_empresas WHERE data_processamento = (SELECT max(data_processamento) FROM silver_empresas)
),
partners AS (
    SELECT * FROM silver_socios WHERE data_processamento = (SELECT max(data_processamento) FROM silver_socios)
),
people AS (
    SELECT porte_descricao, faixa_etaria, p.data_processamento::DATE - data_entrada_sociedade AS tenure
    FROM partners p JOIN companies USING (cnpj)
    WHERE tipo_socio = '2' AND faixa_etaria IS NOT NULL
)
SELECT porte_descricao, faixa_etaria, count(*) AS partners,
       count(*) / sum(count(*)) OVER (PARTITION BY porte_descricao) AS share,
       median(tenure) FILTER (tenure >= 0) AS median_tenure_days
FROM people
GROUP BY porte_descricao, faixa_etaria
