-- needs: _state_rows
SELECT *, ANO_CMPT || MES_CMPT AS month
FROM _state_rows
WHERE regexp_full_match(ANO_CMPT, '[0-9]{4}') AND MES_CMPT IN ('01', '02', '03', '04', '05', '06', '07', '08', '09', '10', '11', '12')
  AND stay_days >= 0 AND amount >= 0
