-- Each country value that raises the foreign flag.
WITH partners AS (
    SELECT * FROM silver_socios WHERE data_processamento = (SELECT max(data_processamento) FROM silver_socios)
),
abroad AS (
    SELECT *, count(DISTINCT pais) OVER (PARTITION BY cnpj) AS countries
    FROM partners WHERE pais NOT IN ('BRASIL', 'BRA')
)
SELECT pais,
       CASE WHEN pais = '' THEN 'empty' WHEN regexp_full_match(pais, '[0-9]+') THEN 'numeric'
            WHEN regexp_full_match(pais, '[Bb][Rr][Aa]([Ss][Ii][Ll])?') THEN 'domestic_variant'
            ELSE 'other' END AS category,
       count(*) AS partners, count(DISTINCT cnpj) AS companies,
       count(DISTINCT cnpj) FILTER (countries = 1) AS sole_cause
FROM abroad
GROUP BY pais
