-- needs: chapter_by_municipality
SELECT CAST(row_number() OVER (ORDER BY admissions DESC, chapter, municipality_id) AS INTEGER) AS rank,
       chapter, municipality_id, municipality_name, admissions
FROM chapter_by_municipality
ORDER BY admissions DESC, chapter, municipality_id
LIMIT 5
