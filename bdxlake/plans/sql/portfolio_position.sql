-- Every claim as in its own latest period, added up per contract, broker and currency.
WITH rows_once AS (
  SELECT DISTINCT id, upper(rtrim(Unique_Market_Reference_UMR)) AS umr,
    CASE WHEN coalesce(rtrim(Settlement_Currency), '') = '' THEN '0' ELSE upper(rtrim(Settlement_Currency)) END AS currency,
    upper(rtrim(Claim_Reference)) AS claim, Reporting_Period_End_Date AS period,
    coalesce(lower(rtrim(Claim_Status)) NOT IN ('c', 'cl', 'clre', 'closed', 're-closed', 'withdrawn', 'denied'), true) AS is_open,
    coalesce(Reserve_Indemnity, 0) + coalesce(Reserve_Fees, 0) + coalesce(Reserve_Expenses, 0)
      + coalesce(Reserve_Attorney_Coverage_Fees, 0) + coalesce(Reserve_Adjusters_Fees, 0) + coalesce(Reserve_TPA_Fees, 0) AS reserve,
    coalesce(Total_Incurred, 0) AS incurred
  FROM bdx_rows
  WHERE rtrim(Unique_Market_Reference_UMR) <> '' AND rtrim(Claim_Reference) <> '' AND Reporting_Period_End_Date IS NOT NULL
), latest AS (
  SELECT umr, claim, max(period) AS period FROM rows_once GROUP BY ALL
), now AS (
  SELECT r.*, left(umr, 5) AS broker FROM rows_once r JOIN latest USING (umr, claim, period)
)
SELECT currency, broker, umr, count(DISTINCT (umr, claim)) AS claims,
  count(DISTINCT (umr, claim)) FILTER (is_open) AS open_claims, sum(reserve) AS reserve, sum(incurred) AS incurred
FROM now GROUP BY GROUPING SETS ((currency, broker, umr), (currency, broker), (currency))
