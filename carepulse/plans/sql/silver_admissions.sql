-- needs: _silver
SELECT facility_id, residence_municipality_id, municipality_id, admitted_on, discharged_on, stay_days, amount, age,
       sex, diagnosis, chapter, period_year, period_month
FROM _silver
