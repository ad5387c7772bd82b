-- needs: extended_indicator, directory_codes
SELECT CAST(row_number() OVER (ORDER BY e.pressure DESC NULLS LAST, e.municipality_id, d.name) AS INTEGER) AS rank,
       e.municipality_id, d.name AS municipality_name, e.admissions, e.avg_stay_days, e.facilities, e.beds,
       e.public_beds, e.pressure, e.public_bed_share, e.dominant_chapter, e.dominant_share
FROM extended_indicator e
JOIN directory_codes d ON d.municipality_id = e.municipality_id
