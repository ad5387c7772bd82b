-- needs: model_base
SELECT CAST(row_number() OVER (ORDER BY admissions_per_1000 DESC, municipality_id) AS INTEGER) AS rank,
       municipality_id, municipality_name, admissions, population, admissions_per_1000
FROM model_base
WHERE admissions_per_1000 IS NOT NULL
ORDER BY admissions_per_1000 DESC, municipality_id
LIMIT 15
