-- Partner records per clock hour of receipt.
SELECT date_trunc('hour', received_at) AS window_start, count(*) AS records,
       count(*) FILTER (cnpj IS NULL OR nome_socio IS NULL OR documento_socio IS NULL) AS incomplete,
       count(*) FILTER (pais NOT IN ('BRASIL', 'BRA')) AS foreign_records,
       incomplete * 10 > records OR foreign_records * 2 > records AS alarm
FROM raw_socios
GROUP BY 1
