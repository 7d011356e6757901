-- Worst-flag label of every contract-period group of checked claim rows.
WITH joined AS (
  SELECT r.Unique_Market_Reference_UMR, r.Reporting_Period_End_Date, k.Critical_Error_Flag AS crit, k.Non_Critical_Flag AS non
  FROM bdx_rows r JOIN integrity_checks k ON k.data_row_id = r.id
), labels AS (
  SELECT Unique_Market_Reference_UMR, Reporting_Period_End_Date,
    CASE WHEN max(crit) = 1 THEN 'Critical_Error_Flag'
         WHEN max(crit) = 0 AND max(CASE WHEN crit = 0 THEN non END) = 1 THEN 'Non_Critical_Flag'
         ELSE 'No Flag' END AS Flag
  FROM joined GROUP BY 1, 2
)
SELECT * FROM labels
