-- Foreign participation per snapshot and country.
WITH stakes AS (
    SELECT data_processamento, pais, cnpj, capital_social, count(*) AS members
    FROM silver_socios JOIN silver_empresas USING (cnpj, data_processamento)
    WHERE pais NOT IN ('BRASIL', 'BRA')
    GROUP BY ALL
),
sizes AS (
    SELECT data_processamento, count(*) AS listed FROM silver_empresas GROUP BY ALL
)
SELECT data_processamento, pais, sum(members)::BIGINT AS partners, count(*) AS companies,
       sum(capital_social) AS total_capital, count(*) / listed AS company_share,
       (rank() OVER (PARTITION BY data_processamento ORDER BY count(*) DESC))::INTEGER AS country_rank
FROM stakes JOIN sizes USING (data_processamento)
GROUP BY data_processamento, pais, listed
