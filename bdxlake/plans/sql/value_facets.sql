-- UMR and period facets of claims loaded in the first half of 2024, over active contracts.
WITH surv AS (
  SELECT DISTINCT Unique_Market_Reference_UMR, Reporting_Period_End_Date FROM bdx_rows
  WHERE CAST(modified_on AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
    AND upper(rtrim(UMR_Risk_Cat_Section)) IN (SELECT upper(rtrim(umr_rc_cc_sn)) FROM umr_register WHERE bdx_status = true)
)
SELECT DISTINCT 'Unique_Market_Reference_UMR' AS Field, Unique_Market_Reference_UMR AS FieldName FROM surv
UNION
SELECT DISTINCT 'Reporting_Period_End_Date', strftime(Reporting_Period_End_Date, '%Y-%m-%d') FROM surv
