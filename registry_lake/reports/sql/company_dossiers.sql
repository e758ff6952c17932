-- Each current company with its partners, in pages of 100.
WITH companies AS (
    SELECT * FROM silver_empresas WHERE data_processamento = (SELECT max(data_processamento) FROM silver_empresas)
),
partners AS (
    SELECT * FROM silver_socios WHERE data_processamento = (SELECT max(data_processamento) FROM silver_socios)
),
paged AS (
    SELECT *, ((row_number() OVER (PARTITION BY cnpj ORDER BY documento_socio) + 99) // 100)::INTEGER AS page_no,
           (count(documento_socio) OVER (PARTITION BY cnpj))::INTEGER AS total_socios
    FROM companies LEFT JOIN partners USING (cnpj)
)
SELECT cnpj, page_no, razao_social, capital_social, total_socios,
       coalesce(
           list(struct_pack(documento_socio, nome_socio, pais) ORDER BY documento_socio)
               FILTER (documento_socio IS NOT NULL),
           []
       ) AS partners
FROM paged
GROUP BY cnpj, page_no, razao_social, capital_social, total_socios
