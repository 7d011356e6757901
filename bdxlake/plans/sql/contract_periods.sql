-- Register keys with claims per period, over active contracts.
WITH surv AS (
  SELECT UMR_Risk_Cat_Section, Reporting_Period_End_Date,
         max(Unique_Market_Reference_UMR) AS Unique_Market_Reference_UMR, max(UMR_Risk_Section) AS UMR_Risk_Section
  FROM bdx_rows
  WHERE upper(rtrim(UMR_Risk_Cat_Section)) IN (SELECT upper(rtrim(umr_rc_cc_sn)) FROM umr_register WHERE bdx_status = true)
  GROUP BY ALL
)
SELECT * FROM surv
