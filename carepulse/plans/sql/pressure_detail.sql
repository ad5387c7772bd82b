-- needs: extended_indicator
SELECT CAST(row_number() OVER (ORDER BY pressure DESC, municipality_id) AS INTEGER) AS rank,
       municipality_id,
       coalesce(municipality_name, CAST(municipality_id AS VARCHAR)) AS label,
       pressure, dominant_chapter, dominant_share, avg_stay_days,
       dominant_chapter || ' (' || CAST(CAST(round_even(CAST(dominant_share AS DECIMAL(12, 3)) * 100, 0) AS BIGINT) AS VARCHAR)
         || '%) · ' || CAST(CAST(round_even(CAST(avg_stay_days AS DECIMAL(20, 1)), 0) AS BIGINT) AS VARCHAR)
         || 'd de permanência' AS note
FROM extended_indicator
WHERE pressure IS NOT NULL AND dominant_chapter IS NOT NULL AND dominant_share IS NOT NULL
  AND avg_stay_days IS NOT NULL
ORDER BY pressure DESC, municipality_id
LIMIT 15
