-- needs: chapter_summary
SELECT CAST(row_number() OVER (ORDER BY chapter) AS INTEGER) AS rank, chapter
FROM (SELECT DISTINCT chapter FROM chapter_summary) t
