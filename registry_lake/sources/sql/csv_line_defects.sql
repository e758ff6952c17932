-- The lines that are badly quoted or have the wrong number of fields.
WITH decoded AS (
    SELECT source_file, source_pos,
           array_to_string([chr(('0x' || byte)::INTEGER) FOR byte IN regexp_extract_all(hex(line_bytes), '..')], '')
               AS line_text
    FROM (SELECT DISTINCT * FROM csv_lines)
),
split AS (
    SELECT *,
           regexp_full_match(line_text || ';', '(("([^"]|"")*"|[^";]*);)+') AS sound,
           [nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(line_text || ';', '("(?:[^"]|"")*"|[^";]*);', 1)] AS fields
    FROM decoded
    WHERE line_text <> ''
),
expected AS (
    SELECT *, CASE WHEN source_file LIKE '%.EMPRECSV' THEN 7 WHEN source_file LIKE '%.SOCIOCSV' THEN 11 END AS width
    FROM split
)
SELECT source_file, source_pos,
       CASE WHEN NOT sound THEN 'bad_quoting' WHEN len(fields) < width THEN 'too_short' ELSE 'too_long' END AS defect,
       CASE WHEN sound THEN len(fields)::INTEGER END AS field_count, line_text
FROM expected
WHERE width IS NOT NULL AND (NOT sound OR len(fields) <> width)
