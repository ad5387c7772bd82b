-- needs: _every_month
WITH stays AS (
  SELECT N_AIH, facility_id, admitted_on, discharged_on, NASC, SEXO, CEP, coalesce(bool_or(MORTE = '1'), false) AS fatal
  FROM _every_month
  WHERE facility_id IS NOT NULL AND discharged_on >= admitted_on AND NASC <> '' AND SEXO <> '' AND CEP <> ''
  GROUP BY ALL
), marked AS (
  SELECT *, EXISTS (
    SELECT 1 FROM stays o
    WHERE o.NASC = s.NASC AND o.SEXO = s.SEXO AND o.CEP = s.CEP AND o.N_AIH <> s.N_AIH
      AND o.admitted_on > s.discharged_on AND o.admitted_on <= s.discharged_on + 30
  ) AS again
  FROM stays s WHERE NOT fatal
)
SELECT facility_id, count(*) AS stays, count(*) FILTER (again) AS readmitted,
  ((2000 * count(*) FILTER (again) + count(*)) // (2 * count(*))) / 1000 AS readmission_rate
FROM marked GROUP BY facility_id
