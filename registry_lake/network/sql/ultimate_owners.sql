-- Each company's unowned owners, found one link at a time.
WITH RECURSIVE partners AS (
    SELECT * FROM silver_socios WHERE data_processamento = (SELECT max(data_processamento) FROM silver_socios)
),
links AS (
    SELECT DISTINCT cnpj, left(documento_socio, 8) AS owner_cnpj
    FROM partners
    WHERE tipo_socio = '1' AND regexp_full_match(documento_socio, '[0-9]{14}')
),
reached (cnpj, owner_cnpj, depth) USING KEY (cnpj, owner_cnpj) AS (
    SELECT cnpj, owner_cnpj, 1 FROM links
    WHERE cnpj <> owner_cnpj AND owner_cnpj NOT IN (SELECT cnpj FROM links WHERE cnpj <> owner_cnpj)
    UNION ALL
    SELECT DISTINCT l.cnpj, r.owner_cnpj, r.depth + 1
    FROM reached r JOIN links l ON l.owner_cnpj = r.cnpj
    WHERE NOT EXISTS (SELECT 1 FROM recurring.reached seen WHERE seen.cnpj = l.cnpj AND seen.owner_cnpj = r.owner_cnpj)
)
SELECT * FROM reached
