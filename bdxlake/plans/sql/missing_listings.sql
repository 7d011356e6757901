-- Every owed month of every active contract, less the listed ones, joined up into runs.
WITH listed AS (
  SELECT DISTINCT upper(rtrim(Unique_Market_Reference_UMR)) AS umr, CAST(date_trunc('month', Reporting_Period_End_Date) AS DATE) AS month
  FROM bdx_rows WHERE rtrim(Unique_Market_Reference_UMR) <> '' AND Reporting_Period_End_Date IS NOT NULL
), active AS (
  SELECT DISTINCT upper(rtrim(umr)) AS umr FROM umr_register WHERE bdx_status AND rtrim(umr) <> ''
), months AS (
  SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM listed
), owed AS (
  SELECT a.umr, m.month FROM active a CROSS JOIN months m
  WHERE m.month >= coalesce((SELECT min(l.month) FROM listed l WHERE l.umr = a.umr), m.month)
), missing AS (
  SELECT umr, month, (SELECT max(l.month) FROM listed l WHERE l.umr = o.umr AND l.month < o.month) AS last_listed
  FROM owed o ANTI JOIN listed USING (umr, month)
)
SELECT umr, min(month) AS first_missing, max(month) AS last_missing, CAST(count(*) AS INTEGER) AS months, last_listed
FROM missing GROUP BY umr, last_listed
