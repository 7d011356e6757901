-- Facets for a TPA caller (two smallest-id TPA roots) selecting the ten smallest-id coverholder
-- roots and the periods January 2023 to December 2024, over contracts of any status.
WITH caller_names AS (
  SELECT upper(rtrim(name)) AS fname FROM (SELECT name FROM party_tree WHERE role = 'TPA' AND parent_id IS NULL ORDER BY id LIMIT 2)
), caller_parents AS (
  SELECT id, upper(rtrim(name)) AS fname FROM party_tree WHERE role = 'TPA' AND upper(rtrim(name)) IN (SELECT fname FROM caller_names)
), caller_aliases AS (
  SELECT id FROM party_tree WHERE role = 'TPA' AND parent_id IN (SELECT id FROM caller_parents)
), lead AS (
  SELECT DISTINCT upper(rtrim(umr)) AS u,
    upper(rtrim(CASE WHEN risk_code IS NULL OR rtrim(risk_code) = '' THEN '0' ELSE risk_code END)) AS r,
    upper(rtrim(CASE WHEN section_no IS NULL OR rtrim(section_no) = '' THEN '0' ELSE section_no END)) AS s
  FROM party_sections WHERE role = 'Underwriter' AND lead = true
), own AS (
  SELECT DISTINCT upper(rtrim(b.section_key)) AS sk FROM party_sections b JOIN lead l
    ON upper(rtrim(b.umr)) = l.u
   AND upper(rtrim(CASE WHEN b.risk_code IS NULL OR rtrim(b.risk_code) = '' THEN '0' ELSE b.risk_code END)) = l.r
   AND upper(rtrim(CASE WHEN b.section_no IS NULL OR rtrim(b.section_no) = '' THEN '0' ELSE b.section_no END)) = l.s
  WHERE b.role = 'TPA' AND b.party_id IN (SELECT id FROM caller_aliases)
), sel_names AS (
  SELECT upper(rtrim(name)) AS fname FROM (SELECT name FROM party_tree WHERE role = 'Coverholder' AND parent_id IS NULL ORDER BY id LIMIT 10)
), sel_parents AS (
  SELECT id FROM party_tree WHERE role = 'Coverholder' AND upper(rtrim(name)) IN (SELECT fname FROM sel_names)
), sel_sections AS (
  SELECT DISTINCT upper(rtrim(b.section_key)) AS sk FROM party_sections b
  WHERE b.role = 'Coverholder' AND b.party_id IN (SELECT id FROM party_tree WHERE role = 'Coverholder' AND parent_id IN (SELECT id FROM sel_parents))
), contracts AS (
  SELECT * FROM umr_register
  WHERE bdx_status IN (true, false) AND upper(rtrim(umr_rc_sn)) IN (SELECT sk FROM own)
    AND (upper(rtrim(umr_rc_sn)) IN (SELECT sk FROM sel_sections) OR NOT EXISTS (SELECT 1 FROM sel_sections))
), surv AS (
  SELECT DISTINCT UMR_Risk_Cat_Section, Reporting_Period_End_Date, Unique_Market_Reference_UMR, UMR_Risk_Section FROM bdx_rows
  WHERE Reporting_Period_End_Date BETWEEN DATE '2023-01-31' AND DATE '2024-12-31'
    AND upper(rtrim(UMR_Risk_Cat_Section)) IN (SELECT upper(rtrim(umr_rc_cc_sn)) FROM contracts)
), party AS (
  SELECT b.role AS Field, q.name AS FieldName FROM party_sections b
  JOIN party_tree p ON p.role = b.role AND p.id = b.party_id
  LEFT JOIN party_tree q ON q.role = b.role AND q.id = p.parent_id
  WHERE b.role IN ('Coverholder', 'Underwriter') AND upper(rtrim(b.section_key)) IN (SELECT upper(rtrim(UMR_Risk_Section)) FROM surv)
    AND (b.role = 'Underwriter' OR upper(rtrim(q.name)) IN (SELECT fname FROM sel_names))
)
SELECT Field, min(FieldName) AS FieldName FROM party GROUP BY Field, upper(rtrim(FieldName))
UNION ALL
SELECT 'TPA', min(c.name) FROM party_tree c JOIN caller_parents p ON c.parent_id = p.id
WHERE c.role = 'TPA' AND c.id IN (SELECT party_id FROM party_sections WHERE role = 'TPA') GROUP BY p.fname
UNION ALL
SELECT DISTINCT 'Unique_Market_Reference_UMR', Unique_Market_Reference_UMR FROM surv
UNION ALL
SELECT DISTINCT 'Reporting_Period_End_Date', strftime(Reporting_Period_End_Date, '%Y-%m-%d') FROM surv
