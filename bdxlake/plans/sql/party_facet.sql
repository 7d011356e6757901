-- Coverholder facet for period 2024-12-31 over active contracts.
WITH surv AS (
  SELECT DISTINCT UMR_Risk_Section FROM bdx_rows
  WHERE Reporting_Period_End_Date = DATE '2024-12-31'
    AND upper(rtrim(UMR_Risk_Cat_Section)) IN (SELECT upper(rtrim(umr_rc_cc_sn)) FROM umr_register WHERE bdx_status = true)
), names AS (
  SELECT q.name AS FieldName FROM party_sections b
  JOIN party_tree p ON p.role = 'Coverholder' AND p.id = b.party_id
  LEFT JOIN party_tree q ON q.role = 'Coverholder' AND q.id = p.parent_id
  WHERE b.role = 'Coverholder' AND upper(rtrim(b.section_key)) IN (SELECT upper(rtrim(UMR_Risk_Section)) FROM surv)
)
SELECT 'Coverholder' AS Field, min(FieldName) AS FieldName FROM names GROUP BY upper(rtrim(FieldName))
