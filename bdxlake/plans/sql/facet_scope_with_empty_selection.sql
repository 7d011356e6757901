-- Facet lists for an admin whose coverholder selection is empty, over active contracts.
WITH surv AS (
  SELECT DISTINCT UMR_Risk_Cat_Section, Reporting_Period_End_Date, Unique_Market_Reference_UMR, UMR_Risk_Section
  FROM bdx_rows
  WHERE upper(rtrim(UMR_Risk_Cat_Section)) IN (SELECT upper(rtrim(umr_rc_cc_sn)) FROM umr_register WHERE bdx_status = true)
), party_facet AS (
  SELECT b.role AS Field, q.name AS FieldName FROM party_sections b
  JOIN party_tree p ON p.role = b.role AND p.id = b.party_id
  LEFT JOIN party_tree q ON q.role = b.role AND q.id = p.parent_id
  WHERE b.role <> 'Coverholder' AND upper(rtrim(b.section_key)) IN (SELECT upper(rtrim(UMR_Risk_Section)) FROM surv)
)
SELECT Field, min(FieldName) AS FieldName FROM party_facet GROUP BY Field, upper(rtrim(FieldName))
UNION ALL
SELECT DISTINCT 'Unique_Market_Reference_UMR', Unique_Market_Reference_UMR FROM surv
UNION ALL
SELECT DISTINCT 'Reporting_Period_End_Date', strftime(Reporting_Period_End_Date, '%Y-%m-%d') FROM surv
