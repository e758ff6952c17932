-- Per partner file, the values that do not look like their field.
SELECT source_file, count(*) AS records,
       count(*) FILTER (NOT regexp_full_match(cnpj, '[0-9]{8}')) AS odd_cnpj,
       count(*) FILTER (tipo_socio NOT IN ('1', '2', '3')) AS odd_type,
       count(*) FILTER (NOT regexp_full_match(faixa_etaria, '[0-9]')) AS odd_age_band,
       count(*) FILTER (regexp_matches(pais, '[*]{3}[0-9]{6}[*]{2}')) AS masked_country,
       greatest(odd_cnpj, odd_type, odd_age_band, masked_country) > records / 2 AS suspect
FROM raw_socios
GROUP BY source_file
