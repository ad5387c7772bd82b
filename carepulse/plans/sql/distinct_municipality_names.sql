-- needs: extended_indicator
SELECT CAST(row_number() OVER (ORDER BY municipality_name) AS INTEGER) AS rank, municipality_name
FROM (SELECT DISTINCT municipality_name FROM extended_indicator WHERE municipality_name IS NOT NULL) t
