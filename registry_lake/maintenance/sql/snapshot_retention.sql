-- Each partner snapshot, kept if it is the last of its month.
WITH snapshots AS (
    SELECT data_processamento, strftime(data_processamento, '%Y_%m') AS load_month, count(*) AS rows_before
    FROM silver_socios
    GROUP BY data_processamento
)
SELECT data_processamento, load_month,
       data_processamento = max(data_processamento) OVER (PARTITION BY load_month) AS kept,
       rows_before, CASE WHEN kept THEN rows_before ELSE 0 END AS rows_after
FROM snapshots
