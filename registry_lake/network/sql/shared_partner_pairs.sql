-- The pairs of companies with at least two partners in common, by brute force.
WITH partners AS (
    SELECT * FROM silver_socios WHERE data_processamento = (SELECT max(data_processamento) FROM silver_socios)
),
named AS (
    SELECT *, count(*) OVER (PARTITION BY cnpj) AS members
    FROM partners WHERE documento_socio <> '' AND nome_socio <> ''
)
SELECT a.cnpj AS cnpj_a, b.cnpj AS cnpj_b, count(*) AS shared_partners, a.members AS partners_a,
       b.members AS partners_b, count(*) / (a.members + b.members - count(*)) AS overlap
FROM named a JOIN named b USING (documento_socio, nome_socio)
WHERE a.cnpj < b.cnpj
GROUP BY a.cnpj, b.cnpj, a.members, b.members
HAVING count(*) >= 2
