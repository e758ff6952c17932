-- The null and repeated keys of each bronze load.
SELECT 'bronze_empresas' AS table_name, data_ingestao, cnpj, NULL::VARCHAR AS documento_socio,
       CASE WHEN cnpj IS NULL THEN 'null_key' ELSE 'repeated_key' END AS violation, count(*) AS row_count
FROM bronze_empresas
GROUP BY data_ingestao, cnpj
HAVING cnpj IS NULL OR count(*) > 1
UNION ALL
SELECT 'bronze_socios', data_ingestao, cnpj, documento_socio,
       CASE WHEN cnpj IS NULL OR documento_socio IS NULL THEN 'null_key' ELSE 'repeated_key' END, count(*)
FROM bronze_socios
GROUP BY data_ingestao, cnpj, documento_socio
HAVING cnpj IS NULL OR documento_socio IS NULL OR count(*) > 1
