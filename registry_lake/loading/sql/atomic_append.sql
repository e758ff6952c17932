-- Each company load, stored whole unless it has a null cnpj.
SELECT data_ingestao, count(*) AS rows_offered, count(*) - count(cnpj) AS null_keys, null_keys = 0 AS accepted,
       CASE WHEN accepted THEN rows_offered ELSE 0 END AS rows_stored
FROM bronze_empresas
GROUP BY data_ingestao
