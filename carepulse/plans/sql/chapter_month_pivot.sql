-- needs: chapter_summary, chapter_by_month
SELECT t.rank, t.chapter,
       CAST(sum(CASE WHEN m.period_month = '02' THEN m.admissions END) AS BIGINT) AS m02,
       CAST(sum(CASE WHEN m.period_month = '06' THEN m.admissions END) AS BIGINT) AS m06,
       CAST(sum(CASE WHEN m.period_month = '08' THEN m.admissions END) AS BIGINT) AS m08,
       CAST(sum(CASE WHEN m.period_month = '12' THEN m.admissions END) AS BIGINT) AS m12
FROM (
  SELECT CAST(row_number() OVER (ORDER BY admissions DESC, chapter) AS INTEGER) AS rank, chapter
  FROM chapter_summary
  ORDER BY admissions DESC, chapter
  LIMIT 10
) t
LEFT JOIN chapter_by_month m ON m.chapter = t.chapter
GROUP BY t.rank, t.chapter
