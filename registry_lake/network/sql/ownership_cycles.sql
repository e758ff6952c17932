-- The companies that own themselves, from the transitive closure of ownership.
WITH RECURSIVE partners AS (
    SELECT * FROM silver_socios WHERE data_processamento = (SELECT max(data_processamento) FROM silver_socios)
),
links AS (
    SELECT DISTINCT cnpj, left(documento_socio, 8) AS owner_cnpj
    FROM partners
    WHERE tipo_socio = '1' AND regexp_full_match(documento_socio, '[0-9]{14}')
),
closure AS (
    SELECT * FROM links
    UNION
    SELECT c.cnpj, l.owner_cnpj FROM closure c JOIN links l ON l.cnpj = c.owner_cnpj
),
mutual AS (
    SELECT cnpj, owner_cnpj FROM closure INTERSECT SELECT owner_cnpj, cnpj FROM closure
)
SELECT cnpj, min(owner_cnpj) AS ring_id, count(*) AS ring_size,
       cnpj IN (SELECT cnpj FROM links WHERE cnpj = owner_cnpj) AS owns_itself
FROM mutual
GROUP BY cnpj
