-- needs: chapter_summary, chapter_by_municipality
SELECT CAST(row_number() OVER (ORDER BY m.admissions DESC, m.municipality_id) AS INTEGER) AS rank,
       m.chapter, m.municipality_id, m.municipality_name, m.admissions
FROM chapter_by_municipality m
WHERE m.chapter = (SELECT chapter FROM chapter_summary ORDER BY admissions DESC, chapter LIMIT 1)
ORDER BY m.admissions DESC, m.municipality_id
LIMIT 8
