-- Outcome of closing the latest month, per active contract.
WITH versions AS (
  SELECT id, modified_on, 0 AS source, Unique_Market_Reference_UMR AS umr, Reporting_Period_End_Date AS period FROM bdx_rows
  UNION ALL SELECT id, modified_on, 1, Unique_Market_Reference_UMR, Reporting_Period_End_Date FROM bdx_row_updates
), newest AS (
  SELECT id, upper(rtrim(umr)) AS umr, CAST(date_trunc('month', period) AS DATE) AS month FROM versions
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_on DESC, source DESC) = 1
), last AS (
  SELECT max(month) AS month FROM newest
), checked AS (
  SELECT data_row_id AS id, coalesce(bool_or(Critical_Error_Flag = 1), false) AS critical FROM integrity_checks GROUP BY data_row_id
), counts AS (
  SELECT umr, count(*) AS n, count(*) FILTER (critical) AS critical, count(*) FILTER (c.id IS NULL) AS unchecked
  FROM newest JOIN last USING (month) LEFT JOIN checked c ON c.id = newest.id GROUP BY umr
), active AS (
  SELECT DISTINCT upper(rtrim(umr)) AS umr FROM umr_register WHERE bdx_status AND rtrim(umr) <> ''
)
SELECT umr, month, coalesce(n, 0) AS claim_rows, coalesce(critical, 0) AS critical_rows, coalesce(unchecked, 0) AS unchecked_rows,
  CASE WHEN n IS NULL THEN 'missing' WHEN critical > 0 OR unchecked = n THEN 'held' ELSE 'issued' END AS status
FROM active LEFT JOIN counts USING (umr) CROSS JOIN last
