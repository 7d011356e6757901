-- Claim rows whose stored BDX key lies in the lead-underwriter contract scope.
WITH scope AS (
  SELECT DISTINCT upper(rtrim(umr_rc_cc_sn)) AS k FROM umr_register
  WHERE bdx_status = true AND upper(rtrim(umr_rc_sn)) IN (
    SELECT upper(rtrim(section_key)) FROM party_sections WHERE role = 'Underwriter' AND lead = true)
)
SELECT DISTINCT id, Unique_Market_Reference_UMR, UMR_Risk_Cat_Section, Reporting_Period_End_Date FROM bdx_rows
WHERE upper(rtrim(UMR_Risk_Cat_Section)) IN (SELECT k FROM scope)
