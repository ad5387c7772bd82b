-- needs: chapter_by_month
SELECT period_month, CAST(sum(admissions) AS BIGINT) AS admissions
FROM chapter_by_month
GROUP BY period_month
