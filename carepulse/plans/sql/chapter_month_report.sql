-- needs: chapter_by_month
SELECT CAST(row_number() OVER (ORDER BY period_month, chapter, period_year) AS INTEGER) AS rank, chapter,
       period_month, admissions
FROM chapter_by_month
