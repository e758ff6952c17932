-- Whom each legal representative acts for.
WITH partners AS (
    SELECT * FROM silver_socios WHERE data_processamento = (SELECT max(data_processamento) FROM silver_socios)
),
mandates AS (
    SELECT *, CASE WHEN pais NOT IN ('BRASIL', 'BRA') THEN pais END AS country,
           count(*) OVER (PARTITION BY representante_legal, nome_representante, pais) AS compatriots
    FROM partners
    WHERE representante_legal NOT IN ('', '***000000**') AND nome_representante <> ''
)
SELECT representante_legal, nome_representante, count(*) AS partners, count(DISTINCT cnpj) AS companies,
       count(country) AS foreign_partners, count(DISTINCT country) AS foreign_countries,
       first(country ORDER BY compatriots DESC, country) FILTER (country IS NOT NULL) AS main_country
FROM mandates
GROUP BY representante_legal, nome_representante
