-- needs: extended_indicator
SELECT count(*) AS municipalities, count(population) AS matched,
       CASE WHEN count(*) > 0 THEN count(population) / count(*) END AS share
FROM extended_indicator
