-- needs: chapter_by_municipality
SELECT municipality_id, chapter AS dominant_chapter,
       ((2000 * admissions + total) // (2 * total)) / 1000 AS dominant_share
FROM (
  SELECT municipality_id, chapter, admissions,
         sum(admissions) OVER (PARTITION BY municipality_id) AS total,
         row_number() OVER (PARTITION BY municipality_id ORDER BY admissions DESC, chapter) AS rn
  FROM chapter_by_municipality
) t
WHERE rn = 1
