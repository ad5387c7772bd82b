-- needs: _every_month
SELECT ANO_CMPT AS period_year, MES_CMPT AS period_month, count(*) AS admissions, sum(amount) AS total_amount,
  count(*) FILTER (before) AS resubmitted, coalesce(sum(amount) FILTER (before), 0) AS resubmitted_amount,
  count(*) FILTER (after) AS superseded, coalesce(sum(amount) FILTER (after), 0) AS superseded_amount
FROM (
  SELECT *,
    EXISTS (SELECT 1 FROM _every_month o WHERE o.N_AIH = a.N_AIH AND o.month < a.month AND o.amount <> a.amount) AS before,
    EXISTS (SELECT 1 FROM _every_month o WHERE o.N_AIH = a.N_AIH AND o.month > a.month AND o.amount <> a.amount) AS after
  FROM _every_month a
) marked
GROUP BY ALL
