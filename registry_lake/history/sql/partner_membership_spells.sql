-- Each unbroken series of snapshots that hold a membership.
WITH calendar AS (
    SELECT data_processamento,
           lag(data_processamento) OVER (ORDER BY data_processamento) AS previous_stamp,
           lead(data_processamento) OVER (ORDER BY data_processamento) AS next_stamp
    FROM (SELECT DISTINCT data_processamento FROM silver_socios)
),
marked AS (
    SELECT *, lag(data_processamento) OVER membership IS DISTINCT FROM previous_stamp AS rejoined
    FROM silver_socios JOIN calendar USING (data_processamento)
    WINDOW membership AS (PARTITION BY cnpj, documento_socio ORDER BY data_processamento)
),
numbered AS (
    SELECT *, sum(rejoined::INTEGER) OVER (PARTITION BY cnpj, documento_socio ORDER BY data_processamento) AS spell
    FROM marked
)
SELECT cnpj, documento_socio, min(data_processamento) AS first_seen, max(data_processamento) AS last_seen,
       last(next_stamp ORDER BY data_processamento) AS left_at, count(*)::INTEGER AS snapshots,
       last(nome_socio ORDER BY data_processamento) AS nome_socio
FROM numbered
GROUP BY cnpj, documento_socio, spell
