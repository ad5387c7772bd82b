-- needs: chapter_by_month
SELECT chapter, period_month,
       CASE period_month WHEN '01' THEN 'Janeiro' WHEN '02' THEN 'Fevereiro' WHEN '03' THEN 'Março'
         WHEN '04' THEN 'Abril' WHEN '05' THEN 'Maio' WHEN '06' THEN 'Junho' WHEN '07' THEN 'Julho'
         WHEN '08' THEN 'Agosto' WHEN '09' THEN 'Setembro' WHEN '10' THEN 'Outubro' WHEN '11' THEN 'Novembro'
         WHEN '12' THEN 'Dezembro' END AS month_name,
       CAST(sum(admissions) AS BIGINT) AS admissions
FROM chapter_by_month
GROUP BY chapter, period_month
