-- Reserves per contract, currency and period against the listing before, claim by claim.
WITH rows_once AS (
  SELECT DISTINCT id, upper(rtrim(Unique_Market_Reference_UMR)) AS umr,
    CASE WHEN coalesce(rtrim(Settlement_Currency), '') = '' THEN '0' ELSE upper(rtrim(Settlement_Currency)) END AS currency,
    upper(rtrim(Claim_Reference)) AS claim, Reporting_Period_End_Date AS period,
    coalesce(Reserve_Indemnity, 0) + coalesce(Reserve_Fees, 0) + coalesce(Reserve_Expenses, 0)
      + coalesce(Reserve_Attorney_Coverage_Fees, 0) + coalesce(Reserve_Adjusters_Fees, 0) + coalesce(Reserve_TPA_Fees, 0) AS reserve
  FROM bdx_rows
  WHERE rtrim(Unique_Market_Reference_UMR) <> '' AND rtrim(Claim_Reference) <> '' AND Reporting_Period_End_Date IS NOT NULL
), claims AS (
  SELECT umr, currency, period, claim, sum(reserve) AS reserve FROM rows_once GROUP BY ALL
), listings AS (
  SELECT umr, currency, period, lag(period) OVER (PARTITION BY umr, currency ORDER BY period) AS earlier
  FROM (SELECT DISTINCT umr, currency, period FROM claims)
), then_claims AS (
  SELECT l.umr, l.currency, l.period, c.claim, c.reserve
  FROM listings l JOIN claims c ON c.umr = l.umr AND c.currency = l.currency AND c.period = l.earlier
), both_sides AS (
  SELECT umr, currency, period, claim, n.reserve AS now, t.reserve AS before
  FROM claims n FULL JOIN then_claims t USING (umr, currency, period, claim)
)
SELECT umr, currency, period AS Reporting_Period_End_Date,
  CAST(coalesce(sum(before), 0) AS DECIMAL(28, 2)) AS opening_reserve,
  CAST(coalesce(sum(now) FILTER (before IS NULL), 0) AS DECIMAL(28, 2)) AS new_reserve,
  CAST(coalesce(sum(now - before), 0) AS DECIMAL(28, 2)) AS changed_reserve,
  CAST(coalesce(sum(before) FILTER (now IS NULL), 0) AS DECIMAL(28, 2)) AS dropped_reserve,
  CAST(coalesce(sum(now), 0) AS DECIMAL(28, 2)) AS closing_reserve,
  count(*) FILTER (now IS NULL) AS dropped_claims
FROM both_sides GROUP BY umr, currency, period
