-- The companies with over a hundred times the lower median capital of their peers.
WITH companies AS (
    SELECT * FROM silver_empresas WHERE data_processamento = (SELECT max(data_processamento) FROM silver_empresas)
),
placed AS (
    SELECT *, count(*) OVER peer_group AS peers, row_number() OVER (peer_group ORDER BY capital_social) AS place
    FROM companies
    WHERE capital_social > 0
    WINDOW peer_group AS (PARTITION BY natureza_juridica, porte_descricao)
),
medians AS (
    SELECT natureza_juridica, porte_descricao, capital_social AS peer_median
    FROM placed
    WHERE peers >= 10 AND place = ceil(peers / 2)
)
SELECT cnpj, natureza_juridica, porte_descricao, capital_social, peers, peer_median,
       capital_social::DOUBLE / peer_median::DOUBLE AS times_median
FROM placed JOIN medians USING (natureza_juridica, porte_descricao)
WHERE capital_social > 100 * peer_median
