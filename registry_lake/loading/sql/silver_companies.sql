-- Each company's oldest complete bronze row.
SELECT cnpj, razao_social, natureza_juridica, coalesce(capital_social, 0) AS capital_social, cod_porte,
       CASE cod_porte WHEN '01' THEN 'Microempresa' WHEN '02' THEN 'Pequeno Porte' WHEN '03' THEN 'Médio Porte'
                      WHEN '04' THEN 'Grande Porte' ELSE 'Desconhecido' END AS porte_descricao,
       TIMESTAMP '2025-01-15 12:00:00' AS data_processamento, '2025_01' AS load_month
FROM bronze_empresas
WHERE cnpj IS NOT NULL AND razao_social IS NOT NULL AND natureza_juridica IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cnpj ORDER BY data_ingestao, source_file, source_pos) = 1
