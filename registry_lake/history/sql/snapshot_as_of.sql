-- The company snapshot that was current in the middle of June 2024.
SELECT * FROM silver_empresas
WHERE data_processamento = (
    SELECT max(data_processamento) FROM silver_empresas WHERE data_processamento <= TIMESTAMP '2024-06-15 00:00:00'
)
