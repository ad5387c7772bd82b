-- needs: capacity_indicator
SELECT CAST(row_number() OVER (ORDER BY pressure DESC NULLS LAST, municipality_id) AS INTEGER) AS rank,
       municipality_id, admissions, avg_stay_days, facilities, beds, public_beds, pressure, public_bed_share
FROM capacity_indicator
