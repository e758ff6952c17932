-- Each bronze partner row with the latest company record at its load.
WITH records AS (
    SELECT * FROM bronze_empresas
    QUALIFY row_number() OVER (PARTITION BY cnpj, data_ingestao ORDER BY source_file, source_pos) = 1
)
SELECT p.data_ingestao, p.source_file, p.source_pos, p.cnpj, documento_socio,
       c.data_ingestao AS company_loaded_at, razao_social, capital_social, cod_porte
FROM bronze_socios p ASOF LEFT JOIN records c ON p.cnpj = c.cnpj AND p.data_ingestao >= c.data_ingestao
