-- The close pairs of ASCII names under one document, by brute force.
WITH spellings AS (
    SELECT DISTINCT documento_socio, nome_socio, regexp_replace(upper(nome_socio), ' +', ' ', 'g') AS plain
    FROM silver_socios
    WHERE nome_socio <> '' AND documento_socio NOT IN ('', '000000', '999999')
)
SELECT documento_socio, a.nome_socio AS name_a, b.nome_socio AS name_b,
       levenshtein(a.plain, b.plain)::INTEGER AS distance
FROM spellings a JOIN spellings b USING (documento_socio)
WHERE a.nome_socio < b.nome_socio AND distance <= 2
