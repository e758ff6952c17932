-- The silver partner keys behind which lie several names or masked documents.
SELECT cnpj, trim(regexp_replace(b.documento_socio, '[^ -~]|[*]', '', 'g'), ' ') AS documento_socio,
       count(DISTINCT nome_socio) AS name_count, count(DISTINCT b.documento_socio) AS form_count,
       count(*) AS row_count, first(nome_socio ORDER BY data_ingestao, source_file, source_pos) AS kept_name
FROM bronze_socios b
WHERE cnpj IS NOT NULL AND nome_socio IS NOT NULL AND b.documento_socio IS NOT NULL
GROUP BY 1, 2
HAVING name_count > 1 OR form_count > 1
