-- needs: _silver, _population_names
SELECT residence_municipality_id, count(*) AS admissions, count(*) FILTER (avoidable) AS avoidable,
  ((2000 * count(*) FILTER (avoidable) + count(*)) // (2 * count(*))) / 1000 AS avoidable_share, any_value(p.population) AS population,
  CASE WHEN any_value(p.population) > 0
    THEN ((200000 * count(*) FILTER (avoidable) + any_value(p.population)) // (2 * any_value(p.population))) / 100 END AS avoidable_per_1000
FROM (
  SELECT *, coalesce(regexp_matches(upper(diagnosis),
    -- conditions that good primary care keeps out of hospital
    '^(A0[0-9]|A1[5-9]|A3[3-7]|A46|A5[0-3]|A95|B0[56]|B16|B26|B5[0-4]|B77|D50|E1[0-4]|E4[0-6]|E5[0-9]|E6[0-4]|E86|G000|G4[0156]|H66|I0[0-2]|I1[01]|I20|I50|I6[3-79]|J0[0-36]|J1[34]|J15[3489]|J181|J2[01]|J31|J4[0-7]|J81|K2[5-8]|K92[0-2]|L0[1-48]|N1[0-2]|N30|N34|N390|N7[0-3]|N7[56]|O23|P350)'), false) AS avoidable
  FROM _silver
  WHERE residence_municipality_id IS NOT NULL
) a
LEFT JOIN _population_names p ON p.municipality_id = residence_municipality_id
GROUP BY residence_municipality_id
