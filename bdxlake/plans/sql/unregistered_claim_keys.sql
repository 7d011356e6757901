-- Stored BDX keys matching no register row.
SELECT UMR_Risk_Cat_Section, count(DISTINCT id) AS rows, count(DISTINCT Reporting_Period_End_Date) AS periods
FROM bdx_rows
WHERE UMR_Risk_Cat_Section IS NOT NULL
  AND upper(rtrim(UMR_Risk_Cat_Section)) NOT IN (SELECT upper(rtrim(umr_rc_cc_sn)) FROM umr_register WHERE umr_rc_cc_sn IS NOT NULL)
GROUP BY 1
