-- needs: chapter_summary
SELECT CAST(row_number() OVER (ORDER BY admissions DESC, chapter) AS INTEGER) AS rank, chapter, admissions,
       avg_stay_days
FROM chapter_summary
