-- Filter lists of every root party.
WITH people AS (
  SELECT DISTINCT role, id, name, parent_id FROM party_tree
), aliases AS (
  SELECT r.role, r.id AS party_id, c.id AS alias_id, c.name AS alias_name
  FROM people r JOIN people c ON c.role = r.role AND c.parent_id = r.id WHERE r.parent_id IS NULL
), bridge AS (
  SELECT *, upper(rtrim(section_key)) AS section, upper(rtrim(umr)) AS u,
    CASE WHEN coalesce(rtrim(risk_code), '') = '' THEN '0' ELSE upper(rtrim(risk_code)) END AS rc,
    CASE WHEN coalesce(rtrim(section_no), '') = '' THEN '0' ELSE upper(rtrim(section_no)) END AS sn
  FROM party_sections
), sections AS (
  SELECT DISTINCT a.role, a.party_id, b.section
  FROM aliases a JOIN bridge b ON b.role = a.role AND b.party_id = a.alias_id
  WHERE b.section IS NOT NULL AND (b.role = 'Coverholder' OR b.role = 'Underwriter' AND b.lead OR b.role = 'TPA' AND EXISTS (
    SELECT 1 FROM bridge l WHERE l.role = 'Underwriter' AND l.lead AND l.u = b.u AND l.rc = b.rc AND l.sn = b.sn))
), contracts AS (
  SELECT DISTINCT s.role, s.party_id, upper(rtrim(g.umr_rc_cc_sn)) AS contract
  FROM sections s JOIN umr_register g ON upper(rtrim(g.umr_rc_sn)) = s.section
  WHERE g.bdx_status AND g.umr_rc_cc_sn IS NOT NULL
), claims AS (
  SELECT c.role, c.party_id, b.* FROM contracts c JOIN bdx_rows b ON upper(rtrim(b.UMR_Risk_Cat_Section)) = c.contract
)
SELECT role, party_id, 'Unique_Market_Reference_UMR' AS Field, Unique_Market_Reference_UMR AS FieldName FROM claims
UNION
SELECT role, party_id, 'Reporting_Period_End_Date', strftime(Reporting_Period_End_Date, '%Y-%m-%d') FROM claims
UNION
SELECT c.role, c.party_id, b.role, q.name
FROM (SELECT DISTINCT role, party_id, upper(rtrim(UMR_Risk_Section)) AS section FROM claims) c
JOIN bridge b ON b.section = c.section AND b.role <> c.role
JOIN people p ON p.role = b.role AND p.id = b.party_id
LEFT JOIN people q ON q.role = p.role AND q.id = p.parent_id
UNION
SELECT a.role, a.party_id, a.role, min(a.alias_name) FROM aliases a
WHERE EXISTS (SELECT 1 FROM party_sections b WHERE b.role = a.role AND b.party_id = a.alias_id)
GROUP BY a.role, a.party_id
