-- needs: capacity_indicator
SELECT CAST(row_number() OVER (ORDER BY pressure DESC, municipality_id) AS INTEGER) AS rank,
       municipality_id, admissions, beds, pressure
FROM capacity_indicator
WHERE pressure IS NOT NULL
ORDER BY pressure DESC, municipality_id
LIMIT 15
