-- needs: _silver
SELECT count(*) AS admissions, count(*) FILTER (WHERE stay_days > 90) AS long_stays
FROM _silver
