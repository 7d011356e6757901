-- Claim rows matching a clean or non-critical group on n() of UMR and period.
WITH joined AS (
  SELECT r.Unique_Market_Reference_UMR, r.Reporting_Period_End_Date, k.Critical_Error_Flag AS crit, k.Non_Critical_Flag AS non
  FROM bdx_rows r JOIN integrity_checks k ON k.data_row_id = r.id
), labels AS (
  SELECT Unique_Market_Reference_UMR, Reporting_Period_End_Date,
    CASE WHEN max(crit) = 1 THEN 'Critical_Error_Flag'
         WHEN max(crit) = 0 AND max(CASE WHEN crit = 0 THEN non END) = 1 THEN 'Non_Critical_Flag'
         ELSE 'No Flag' END AS Flag
  FROM joined GROUP BY 1, 2
), kept AS (
  SELECT DISTINCT
    CASE WHEN Unique_Market_Reference_UMR IS NULL OR rtrim(Unique_Market_Reference_UMR) = '' THEN '0' ELSE Unique_Market_Reference_UMR END AS g0,
    CASE WHEN Reporting_Period_End_Date IS NULL THEN '0' ELSE CAST(Reporting_Period_End_Date AS VARCHAR) END AS g1
  FROM labels WHERE Flag IN ('No Flag', 'Non_Critical_Flag')
)
SELECT DISTINCT r.id FROM bdx_rows r JOIN kept k
  ON k.g0 = CASE WHEN r.Unique_Market_Reference_UMR IS NULL OR rtrim(r.Unique_Market_Reference_UMR) = '' THEN '0' ELSE r.Unique_Market_Reference_UMR END
 AND k.g1 = CASE WHEN r.Reporting_Period_End_Date IS NULL THEN '0' ELSE CAST(r.Reporting_Period_End_Date AS VARCHAR) END
