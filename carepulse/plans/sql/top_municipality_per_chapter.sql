-- needs: chapter_summary, chapter_by_municipality
SELECT t.chapter_rank, t.chapter, m.municipality_id, m.municipality_name, m.admissions
FROM (
  SELECT CAST(row_number() OVER (ORDER BY admissions DESC, chapter) AS INTEGER) AS chapter_rank, chapter
  FROM chapter_summary
  ORDER BY admissions DESC, chapter
  LIMIT 5
) t
JOIN (
  SELECT *, row_number() OVER (PARTITION BY chapter ORDER BY admissions DESC, municipality_id) AS rn
  FROM chapter_by_municipality
) m ON m.chapter = t.chapter AND m.rn = 1
