-- needs: monthly_seasonality
SELECT CAST(row_number() OVER (ORDER BY year_month, period_year, period_month) AS INTEGER) AS rank,
       period_year, period_month, admissions,
       CASE period_month WHEN '01' THEN 'Janeiro' WHEN '02' THEN 'Fevereiro' WHEN '03' THEN 'Março'
         WHEN '04' THEN 'Abril' WHEN '05' THEN 'Maio' WHEN '06' THEN 'Junho' WHEN '07' THEN 'Julho'
         WHEN '08' THEN 'Agosto' WHEN '09' THEN 'Setembro' WHEN '10' THEN 'Outubro' WHEN '11' THEN 'Novembro'
         WHEN '12' THEN 'Dezembro' END AS month_name,
       CASE period_month WHEN '01' THEN 'Jan' WHEN '02' THEN 'Fev' WHEN '03' THEN 'Mar' WHEN '04' THEN 'Abr'
         WHEN '05' THEN 'Mai' WHEN '06' THEN 'Jun' WHEN '07' THEN 'Jul' WHEN '08' THEN 'Ago' WHEN '09' THEN 'Set'
         WHEN '10' THEN 'Out' WHEN '11' THEN 'Nov' WHEN '12' THEN 'Dez' END AS month_short,
       replace(format('{:,}', admissions), ',', '.') AS admissions_text
FROM monthly_seasonality
