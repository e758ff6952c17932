-- A profile of every raw field.
WITH cells AS (
    SELECT 'raw_empresas' AS table_name, field_name, value FROM raw_empresas
    UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(* EXCLUDE (received_at, source_file, source_pos))))
    UNION ALL
    SELECT 'raw_socios', field_name, value FROM raw_socios
    UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(* EXCLUDE (received_at, source_file, source_pos))))
),
counted AS (
    SELECT *, count(value) OVER (PARTITION BY table_name, field_name, value) AS copies FROM cells
)
SELECT table_name, field_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count,
       min(length(value))::INTEGER AS min_length, max(length(value))::INTEGER AS max_length,
       first(value ORDER BY copies DESC, value) AS top_value, max(copies) AS top_count
FROM counted
GROUP BY table_name, field_name
