-- needs: _state_rows
WITH days AS (
  SELECT DISTINCT facility_id, N_AIH, CAST(unnest(generate_series(admitted_on, greatest(admitted_on, discharged_on - 1), INTERVAL 1 DAY)) AS DATE) AS day
  FROM _state_rows
  WHERE facility_id IS NOT NULL AND discharged_on >= admitted_on
), daily AS (
  SELECT facility_id, day, count(*) AS patients FROM days WHERE year(day) = 2024 GROUP BY ALL
), used AS (
  SELECT facility_id, year(day) * 100 + month(day) AS year_month, sum(patients) AS patient_days, max(patients) AS peak_patients
  FROM daily GROUP BY ALL
), beds AS (
  SELECT CASE WHEN regexp_full_match(CNES, '-?[0-9]+') THEN TRY_CAST(CNES AS INTEGER) END AS facility_id, COMP AS year_month,
    avg(LEITOS_EXISTENTES) AS beds
  FROM raw_beds WHERE UF = 'SP' AND COMP BETWEEN 202401 AND 202412 GROUP BY ALL HAVING facility_id IS NOT NULL
)
SELECT facility_id, year_month, coalesce(patient_days, 0) AS patient_days, coalesce(peak_patients, 0) AS peak_patients, beds,
  CASE WHEN beds > 0 THEN patient_days_or_0 / (beds * day(last_day(make_date(year_month // 100, year_month % 100, 1)))) END AS occupancy
FROM (SELECT *, coalesce(patient_days, 0) AS patient_days_or_0 FROM used FULL JOIN beds USING (facility_id, year_month)) u
