-- needs: _silver
SELECT min(stay_days) AS min_stay,
       CAST(quantile_disc(stay_days, 0.5) AS INTEGER) AS p50,
       CAST(quantile_disc(stay_days, 0.9) AS INTEGER) AS p90,
       CAST(quantile_disc(stay_days, 0.99) AS INTEGER) AS p99,
       max(stay_days) AS max_stay
FROM _silver
