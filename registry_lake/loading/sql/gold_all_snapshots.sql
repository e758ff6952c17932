-- Partner figures when snapshots are ignored: each company row counts every partner row of its cnpj.
WITH per_row AS (
    SELECT cnpj, razao_social, capital_social,
           (SELECT count(*) FROM silver_socios p WHERE p.cnpj = c.cnpj) AS partner_rows
    FROM silver_empresas c
)
SELECT cnpj, razao_social, capital_social, sum(partner_rows)::BIGINT AS total_socios,
       cnpj IN (SELECT cnpj FROM silver_socios WHERE pais NOT IN ('BRASIL', 'BRA')) AS flag_socio_estrangeiro
FROM per_row
GROUP BY cnpj, razao_social, capital_social
