-- The sound lines of company extracts, as text columns.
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
)
SELECT fields[1] AS cnpj,
       fields[2] AS razao_social,
       fields[3] AS natureza_juridica,
       fields[4] AS qualificacao_responsavel,
       fields[5] AS capital_social,
       fields[6] AS cod_porte,
       source_file, source_pos
FROM split
WHERE source_file LIKE '%.EMPRECSV' AND sound AND len(fields) <= 7
