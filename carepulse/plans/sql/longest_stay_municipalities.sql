-- needs: capacity_indicator
SELECT CAST(row_number() OVER (ORDER BY avg_stay_days DESC NULLS LAST, municipality_id) AS INTEGER) AS rank,
       municipality_id, avg_stay_days, admissions
FROM capacity_indicator
WHERE admissions >= 30
ORDER BY avg_stay_days DESC NULLS LAST, municipality_id
LIMIT 15
