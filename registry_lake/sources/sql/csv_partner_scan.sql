-- The sound lines of partner extracts, as text columns.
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
       fields[2] AS tipo_socio,
       fields[3] AS nome_socio,
       fields[4] AS documento_socio,
       fields[5] AS codigo_qualificacao_socio,
       fields[6] AS data_entrada_sociedade,
       fields[7] AS faixa_etaria,
       fields[8] AS pais,
       fields[9] AS representante_legal,
       fields[10] AS nome_representante,
       fields[11] AS qualificacao_representante,
       source_file, source_pos
FROM split
WHERE source_file LIKE '%.SOCIOCSV' AND sound AND len(fields) <= 11
