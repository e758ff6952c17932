-- The bronze partner loads by calendar month.
SELECT strftime(data_ingestao, '%Y_%m') AS load_month,
       date_trunc('month', data_ingestao)::DATE AS month_start,
       last_day(data_ingestao) + 1 AS month_end,
       count(*) AS row_count, count(DISTINCT data_ingestao) AS loads,
       min(data_ingestao) AS first_stamp, max(data_ingestao) AS last_stamp
FROM bronze_socios
GROUP BY ALL
