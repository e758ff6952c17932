-- The partner records without a record of their company within 72 hours.
WITH receipts AS (
    SELECT regexp_replace(cnpj, '^[\t-\r\x1c- \x85\xa0]+|[\t-\r\x1c- \x85\xa0]+$', '', 'g') AS cnpj, received_at
    FROM raw_empresas
),
records AS (
    SELECT DISTINCT received_at, source_file, source_pos, trim(regexp_replace(cnpj, '[^ -~]', '', 'g'), ' ') AS cnpj
    FROM raw_socios
)
SELECT * FROM records p
WHERE NOT EXISTS (
    SELECT 1 FROM receipts c
    WHERE c.cnpj = p.cnpj
      AND c.received_at BETWEEN p.received_at - INTERVAL 72 HOUR AND p.received_at + INTERVAL 72 HOUR
)
