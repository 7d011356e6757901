-- Page for a coverholder caller naming the two coverholder roots with the smallest ids.
WITH callers AS (
  SELECT upper(rtrim(name)) AS fname FROM party_tree
  WHERE role = 'Coverholder' AND parent_id IS NULL ORDER BY id LIMIT 2
), named AS (
  SELECT p.id FROM party_tree p JOIN callers c ON upper(rtrim(p.name)) = c.fname WHERE p.role = 'Coverholder'
), aliases AS (
  SELECT DISTINCT ch.id FROM party_tree ch JOIN named n ON ch.parent_id = n.id WHERE ch.role = 'Coverholder'
), scope AS (
  SELECT DISTINCT upper(rtrim(section_key)) AS sk FROM party_sections
  WHERE role = 'Coverholder' AND party_id IN (SELECT id FROM aliases)
), keyed AS (
  SELECT *,
    CASE WHEN Risk_Code IS NULL OR rtrim(Risk_Code) = '' THEN '0' ELSE Risk_Code END AS n_rc,
    CASE WHEN Lloyds_Cat_Code IS NULL OR rtrim(Lloyds_Cat_Code) = '' THEN '0' ELSE Lloyds_Cat_Code END AS n_cc,
    CASE WHEN Section_No IS NULL OR rtrim(Section_No) = '' THEN '0' ELSE Section_No END AS n_sn,
    CASE WHEN Settlement_Currency IS NULL OR rtrim(Settlement_Currency) = '' THEN '0' ELSE Settlement_Currency END AS n_cur,
    CASE WHEN Year_of_Account IS NULL THEN '0' ELSE CAST(Year_of_Account AS VARCHAR) END AS n_yr
  FROM bdx_rows
), keys AS (
  SELECT *,
    Unique_Market_Reference_UMR || '_' || n_rc || '_' || n_cc || '_' || n_sn || '_' || n_cur || '_' || n_yr AS bdx_key,
    Unique_Market_Reference_UMR || '_' || n_rc || '_' || n_sn AS section_key
  FROM keyed
), scoped AS (
  SELECT * FROM keys WHERE upper(rtrim(UMR_Risk_Section)) IN (SELECT sk FROM scope)
), flagged AS (
  SELECT bdx_key,
    CASE WHEN coalesce(Reserve_Indemnity = 0, false) AND coalesce(Reserve_Fees = 0, false)
          AND coalesce(Reserve_Expenses = 0, false) AND coalesce(Reserve_Attorney_Coverage_Fees = 0, false)
          AND coalesce(Reserve_Adjusters_Fees = 0, false) AND coalesce(Reserve_TPA_Fees = 0, false)
         THEN 0 ELSE 1 END AS r,
    CASE WHEN lower(rtrim(Claim_Status)) IN ('c','cl','clre','closed','re-closed','withdrawn','denied') THEN 0 ELSE 1 END AS c
  FROM scoped WHERE bdx_key IS NOT NULL
), status AS (
  SELECT bdx_key,
    CASE WHEN min(r) = max(r) THEN CAST(min(r) AS VARCHAR) ELSE '0,1' END AS reserve_status,
    CASE WHEN min(c) = max(c) THEN CAST(min(c) AS VARCHAR) ELSE '0,1' END AS claim_status
  FROM flagged GROUP BY bdx_key
), page AS (
  SELECT DISTINCT g.id, g.created_on, g.modified_on, g.umr, g.bdx_status, g.fcp_status, g.risk_code, g.section_no, g.cat_code, g.umr_rc_cc_sn, g.umr_rc_sn, g.billing_status, g.currency_type, g.fcp_start_date,
    CASE WHEN s.reserve_status = '0,1' THEN '1' ELSE s.reserve_status END AS reserve_status,
    CASE WHEN s.claim_status = '0,1' THEN '1' ELSE s.claim_status END AS claim_status,
    s.reserve_status AS raw_reserve, s.claim_status AS raw_claim
  FROM umr_register g JOIN status s ON upper(rtrim(g.umr_rc_cc_sn)) = upper(rtrim(s.bdx_key))
)
SELECT id, created_on, modified_on, umr, bdx_status, fcp_status, risk_code, section_no, cat_code,
       umr_rc_cc_sn, umr_rc_sn, billing_status, currency_type, fcp_start_date, reserve_status, claim_status
FROM page WHERE bdx_status IS NOT NULL AND fcp_status IS NOT NULL
ORDER BY umr NULLS FIRST, id
