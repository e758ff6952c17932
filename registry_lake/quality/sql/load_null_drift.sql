-- Each load's share of nulls per field, against that of the earlier loads.
WITH cells AS (
    SELECT 'bronze_empresas' AS table_name, *
    FROM (SELECT data_ingestao, COLUMNS(* EXCLUDE (data_ingestao, source_file, source_pos)) IS NULL AS "\0"
          FROM bronze_empresas)
    UNPIVOT (missing FOR field_name IN (COLUMNS(* EXCLUDE (data_ingestao))))
    UNION ALL
    SELECT 'bronze_socios', *
    FROM (SELECT data_ingestao, COLUMNS(* EXCLUDE (data_ingestao, source_file, source_pos)) IS NULL AS "\0"
          FROM bronze_socios)
    UNPIVOT (missing FOR field_name IN (COLUMNS(* EXCLUDE (data_ingestao))))
),
loads AS (
    SELECT table_name, data_ingestao, count(*) AS row_count, field_name, count(*) FILTER (missing) AS null_count
    FROM cells
    GROUP BY ALL
),
running AS (
    SELECT *, sum(null_count) OVER so_far AS all_nulls, sum(row_count) OVER so_far AS all_rows
    FROM loads
    WINDOW so_far AS (PARTITION BY table_name, field_name ORDER BY data_ingestao)
)
SELECT table_name, data_ingestao, row_count, field_name, null_count, null_count / row_count AS null_share,
       (all_nulls - null_count) / nullif(all_rows - row_count, 0) AS earlier_share,
       (null_share - earlier_share) / nullif(sqrt(
           all_nulls / all_rows * (1 - all_nulls / all_rows) * (1 / row_count + 1 / nullif(all_rows - row_count, 0))
       ), 0) AS z_score
FROM running
