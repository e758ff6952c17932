-- Per snapshot, the cnpj that have partners but no company row.
WITH orphans AS (
    SELECT data_processamento, cnpj, count(*) AS partners,
           count(*) FILTER (pais NOT IN ('BRASIL', 'BRA')) AS foreign_partners
    FROM silver_socios ANTI JOIN silver_empresas USING (cnpj, data_processamento)
    GROUP BY data_processamento, cnpj
)
SELECT *, (SELECT max(c.data_processamento) FROM silver_empresas c
           WHERE c.cnpj = o.cnpj AND c.data_processamento < o.data_processamento) AS last_listed
FROM orphans o
