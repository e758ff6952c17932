-- The current partners by the month they joined.
WITH partners AS (
    SELECT * FROM silver_socios WHERE data_processamento = (SELECT max(data_processamento) FROM silver_socios)
),
months AS (
    SELECT date_trunc('month', data_entrada_sociedade)::DATE AS entry_month, count(*) AS entries,
           count(DISTINCT cnpj) AS companies, count(*) FILTER (pais NOT IN ('BRASIL', 'BRA')) AS foreign_entries
    FROM partners
    WHERE data_entrada_sociedade <= data_processamento::DATE
    GROUP BY ALL
)
SELECT *, (sum(entries) OVER (ORDER BY entry_month RANGE INTERVAL 11 MONTH PRECEDING))::BIGINT AS entries_12m,
       (sum(entries) OVER (ORDER BY entry_month))::BIGINT AS entries_to_date
FROM months
