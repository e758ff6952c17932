-- Each company's nearest directly foreign company, found one link at a time.
WITH RECURSIVE companies AS (
    SELECT * FROM silver_empresas WHERE data_processamento = (SELECT max(data_processamento) FROM silver_empresas)
),
partners AS (
    SELECT * FROM silver_socios WHERE data_processamento = (SELECT max(data_processamento) FROM silver_socios)
),
links AS (
    SELECT DISTINCT cnpj, left(documento_socio, 8) AS owner_cnpj
    FROM partners
    WHERE tipo_socio = '1' AND regexp_full_match(documento_socio, '[0-9]{14}')
),
reached (cnpj, hops, via_cnpj) USING KEY (cnpj) AS (
    SELECT DISTINCT cnpj, 0, cnpj FROM partners WHERE pais NOT IN ('BRASIL', 'BRA')
    UNION ALL
    SELECT l.cnpj, min(r.hops) + 1, min(r.via_cnpj)
    FROM reached r JOIN links l ON l.owner_cnpj = r.cnpj
    WHERE l.cnpj NOT IN (SELECT cnpj FROM recurring.reached)
    GROUP BY l.cnpj
)
SELECT cnpj, hops IS NOT NULL AS exposed, hops, via_cnpj FROM companies LEFT JOIN reached USING (cnpj)
