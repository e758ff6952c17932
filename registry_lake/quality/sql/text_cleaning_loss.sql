-- What the reduction to ASCII does to each partner text field.
WITH cells AS (
    SELECT field_name, value, trim(regexp_replace(value, '[^ -~]', '', 'g'), ' ') AS cleaned
    FROM (SELECT * EXCLUDE (data_entrada_sociedade) FROM raw_socios)
    UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(* EXCLUDE (received_at, source_file, source_pos))))
)
SELECT field_name, count(value) AS filled,
       count(*) FILTER (cleaned <> value) AS changed,
       count(*) FILTER (cleaned <> value AND cleaned = '') AS emptied,
       coalesce(sum(length(value) - length(cleaned)), 0)::BIGINT AS characters_lost,
       count(DISTINCT value) AS distinct_before, count(DISTINCT cleaned) AS distinct_after
FROM cells
GROUP BY field_name
