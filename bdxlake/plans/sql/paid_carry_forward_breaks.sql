-- Previously paid amounts of a claim against the claim's latest earlier period.
WITH rows_once AS (
  SELECT DISTINCT id, upper(rtrim(Unique_Market_Reference_UMR)) AS umr,
    CASE WHEN coalesce(rtrim(Settlement_Currency), '') = '' THEN '0' ELSE upper(rtrim(Settlement_Currency)) END AS currency,
    upper(rtrim(Claim_Reference)) AS claim_reference, Reporting_Period_End_Date AS period,
    coalesce(Previously_Paid_Indemnity, 0) AS before_i, coalesce(Paid_This_Month_Indemnity, 0) AS now_i,
    coalesce(Previously_Paid_Fees, 0) AS before_f, coalesce(Paid_This_Month_Fees, 0) AS now_f
  FROM bdx_rows
  WHERE rtrim(Unique_Market_Reference_UMR) <> '' AND rtrim(Claim_Reference) <> '' AND Reporting_Period_End_Date IS NOT NULL
), periods AS (
  SELECT umr, currency, claim_reference, period,
    sum(before_i) AS before_i, sum(now_i) AS now_i, sum(before_f) AS before_f, sum(now_f) AS now_f
  FROM rows_once GROUP BY ALL
)
SELECT n.umr, n.currency, n.claim_reference, n.period, e.period,
  n.before_i - e.before_i - e.now_i AS indemnity_difference, n.before_f - e.before_f - e.now_f AS fees_difference
FROM periods n ASOF JOIN periods e
  ON e.umr = n.umr AND e.currency = n.currency AND e.claim_reference = n.claim_reference AND e.period < n.period
WHERE n.before_i <> e.before_i + e.now_i OR n.before_f <> e.before_f + e.now_f
