-- needs: extended_indicator
SELECT municipality_name, municipality_id, pressure, public_bed_share, avg_stay_days, dominant_chapter,
       dominant_share
FROM (
  SELECT *, row_number() OVER (PARTITION BY municipality_name ORDER BY pressure DESC NULLS LAST, municipality_id) AS rn
  FROM extended_indicator
  WHERE municipality_name IS NOT NULL
) t
WHERE rn = 1
