-- needs: chapter_summary
SELECT CAST(row_number() OVER (ORDER BY avg_stay_days DESC NULLS LAST, chapter) AS INTEGER) AS rank,
       chapter, avg_stay_days, admissions
FROM chapter_summary
ORDER BY avg_stay_days DESC NULLS LAST, chapter
LIMIT 10
