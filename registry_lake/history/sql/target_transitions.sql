-- The companies whose target status differs between neighbouring snapshots.
WITH calendar AS (
    SELECT data_processamento,
           lag(data_processamento) OVER (ORDER BY data_processamento) AS previous_stamp,
           lead(data_processamento) OVER (ORDER BY data_processamento) AS next_stamp
    FROM (SELECT DISTINCT data_processamento FROM silver_empresas)
),
counts AS (
    SELECT data_processamento, cnpj, count(*) AS partners FROM silver_socios GROUP BY ALL
),
steps AS (
    SELECT cnpj, previous_stamp AS old_stamp, data_processamento AS new_stamp
    FROM silver_empresas JOIN calendar USING (data_processamento) WHERE previous_stamp IS NOT NULL
    UNION
    SELECT cnpj, data_processamento, next_stamp
    FROM silver_empresas JOIN calendar USING (data_processamento) WHERE next_stamp IS NOT NULL
),
compared AS (
    SELECT s.cnpj, new_stamp, o.cnpj IS NULL OR n.cnpj IS NULL AS unlisted,
           coalesce(o.cod_porte = '03', false) AS old_sized, coalesce(n.cod_porte = '03', false) AS new_sized,
           coalesce(op.partners, 0) AS old_partners, coalesce(np.partners, 0) AS new_partners
    FROM steps s
    LEFT JOIN silver_empresas o ON o.cnpj = s.cnpj AND o.data_processamento = old_stamp
    LEFT JOIN silver_empresas n ON n.cnpj = s.cnpj AND n.data_processamento = new_stamp
    LEFT JOIN counts op ON op.cnpj = s.cnpj AND op.data_processamento = old_stamp
    LEFT JOIN counts np ON np.cnpj = s.cnpj AND np.data_processamento = new_stamp
)
SELECT new_stamp AS data_processamento, cnpj,
       CASE WHEN new_sized AND new_partners > 1 THEN 'gained' ELSE 'lost' END AS direction,
       CASE WHEN unlisted THEN 'listing' WHEN old_sized = new_sized THEN 'partners'
            WHEN (old_partners > 1) = (new_partners > 1) THEN 'size' ELSE 'both' END AS cause,
       old_partners, new_partners
FROM compared
WHERE (old_sized AND old_partners > 1) <> (new_sized AND new_partners > 1)
