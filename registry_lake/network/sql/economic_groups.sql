-- The connected groups of listed companies, by passing the least cnpj along the links.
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
ties AS (
    SELECT cnpj AS a, owner_cnpj AS b FROM links
    WHERE cnpj IN (SELECT cnpj FROM companies) AND owner_cnpj IN (SELECT cnpj FROM companies)
    UNION
    SELECT cnpj, min(cnpj) OVER (PARTITION BY documento_socio, nome_socio)
    FROM partners SEMI JOIN companies USING (cnpj)
    WHERE documento_socio <> '' AND nome_socio <> ''
),
neighbours AS (
    SELECT a, b FROM ties UNION SELECT b, a FROM ties
),
labels (cnpj, group_id) USING KEY (cnpj) AS (
    SELECT cnpj, cnpj FROM companies
    UNION ALL
    SELECT n.b, min(l.group_id)
    FROM labels l JOIN neighbours n ON n.a = l.cnpj JOIN recurring.labels known ON known.cnpj = n.b
    WHERE l.group_id < known.group_id
    GROUP BY n.b
)
SELECT cnpj, group_id, count(*) OVER members AS group_size, sum(capital_social) OVER members AS group_capital
FROM companies JOIN labels USING (cnpj)
WINDOW members AS (PARTITION BY group_id)
