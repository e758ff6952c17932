-- The companies whose oldest and newest complete bronze rows differ.
WITH complete AS (
    SELECT * REPLACE (coalesce(capital_social, 0) AS capital_social),
           row_number() OVER (PARTITION BY cnpj ORDER BY data_ingestao, source_file, source_pos) AS place,
           count(*) OVER (PARTITION BY cnpj) AS records
    FROM bronze_empresas
    WHERE cnpj IS NOT NULL AND razao_social IS NOT NULL AND natureza_juridica IS NOT NULL
)
SELECT cnpj, o.data_ingestao AS kept_load, n.data_ingestao AS newest_load,
       concat_ws(
           ',',
           CASE WHEN o.razao_social <> n.razao_social THEN 'razao_social' END,
           CASE WHEN o.natureza_juridica <> n.natureza_juridica THEN 'natureza_juridica' END,
           CASE WHEN o.capital_social <> n.capital_social THEN 'capital_social' END,
           CASE WHEN o.cod_porte IS DISTINCT FROM n.cod_porte THEN 'cod_porte' END
       ) AS outdated_fields,
       o.cod_porte AS kept_size, n.cod_porte AS newest_size
FROM (SELECT * FROM complete WHERE place = 1) o
JOIN (SELECT * FROM complete WHERE place = records) n USING (cnpj)
WHERE outdated_fields <> ''
