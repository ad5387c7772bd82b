-- needs: chapter_by_municipality, directory_codes
SELECT CAST(row_number() OVER (ORDER BY m.admissions DESC, m.chapter, m.municipality_id, d.name) AS INTEGER) AS rank,
       m.chapter, m.municipality_id, d.name AS municipality_name, m.admissions
FROM chapter_by_municipality m
JOIN directory_codes d ON d.municipality_id = m.municipality_id
