-- The companies that went from each size label to each between neighbouring snapshots.
WITH calendar AS (
    SELECT data_processamento,
           lag(data_processamento) OVER (ORDER BY data_processamento) AS previous_stamp,
           lead(data_processamento) OVER (ORDER BY data_processamento) AS next_stamp
    FROM (SELECT DISTINCT data_processamento FROM silver_empresas)
),
dated AS (
    SELECT * FROM silver_empresas JOIN calendar USING (data_processamento)
),
moves AS (
    SELECT coalesce(n.data_processamento, o.next_stamp) AS data_processamento,
           o.porte_descricao AS old_label, n.porte_descricao AS new_label, count(*) AS companies
    FROM (SELECT * FROM dated WHERE next_stamp IS NOT NULL) o
    FULL JOIN (SELECT * FROM dated WHERE previous_stamp IS NOT NULL) n
        ON o.cnpj = n.cnpj AND o.next_stamp = n.data_processamento
    GROUP BY ALL
)
SELECT *, companies / sum(companies) OVER (PARTITION BY data_processamento, old_label) AS share FROM moves
