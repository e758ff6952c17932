-- Each current company with each of its partners.
WITH companies AS (
    SELECT * FROM silver_empresas WHERE data_processamento = (SELECT max(data_processamento) FROM silver_empresas)
),
partners AS (
    SELECT * FROM silver_socios WHERE data_processamento = (SELECT max(data_processamento) FROM silver_socios)
)
SELECT cnpj, razao_social, porte_descricao, documento_socio, nome_socio, data_entrada_sociedade, pais,
       pais NOT IN ('BRASIL', 'BRA') AS foreign_partner
FROM companies LEFT JOIN partners USING (cnpj)
