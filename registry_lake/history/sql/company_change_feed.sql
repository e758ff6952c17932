-- The companies that differ between neighbouring snapshots.
WITH calendar AS (
    SELECT data_processamento,
           lag(data_processamento) OVER (ORDER BY data_processamento) AS previous_stamp,
           lead(data_processamento) OVER (ORDER BY data_processamento) AS next_stamp
    FROM (SELECT DISTINCT data_processamento FROM silver_empresas)
),
earlier AS (
    SELECT * FROM silver_empresas JOIN calendar USING (data_processamento) WHERE next_stamp IS NOT NULL
),
later AS (
    SELECT * FROM silver_empresas JOIN calendar USING (data_processamento) WHERE previous_stamp IS NOT NULL
)
SELECT coalesce(n.data_processamento, o.next_stamp) AS data_processamento, coalesce(n.cnpj, o.cnpj) AS cnpj,
       CASE WHEN o.cnpj IS NULL THEN 'added' WHEN n.cnpj IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       CASE WHEN change_type = 'changed' THEN concat_ws(
           ',',
           CASE WHEN o.razao_social IS DISTINCT FROM n.razao_social THEN 'razao_social' END,
           CASE WHEN o.natureza_juridica IS DISTINCT FROM n.natureza_juridica THEN 'natureza_juridica' END,
           CASE WHEN o.capital_social IS DISTINCT FROM n.capital_social THEN 'capital_social' END,
           CASE WHEN o.cod_porte IS DISTINCT FROM n.cod_porte THEN 'cod_porte' END
       ) END AS changed_fields,
       o.capital_social AS old_capital, n.capital_social AS new_capital,
       o.cod_porte AS old_size, n.cod_porte AS new_size
FROM earlier o FULL JOIN later n ON o.cnpj = n.cnpj AND o.next_stamp = n.data_processamento
WHERE changed_fields IS DISTINCT FROM ''
