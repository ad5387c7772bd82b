-- needs: extended_indicator
SELECT * FROM extended_indicator WHERE beds IS NOT NULL AND pressure IS NOT NULL
