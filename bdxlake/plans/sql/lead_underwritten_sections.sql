-- TPA-bridged sections with at least one lead underwriter.
WITH lead AS (
  SELECT DISTINCT upper(rtrim(umr)) AS u,
    upper(rtrim(CASE WHEN risk_code IS NULL OR rtrim(risk_code) = '' THEN '0' ELSE risk_code END)) AS r,
    upper(rtrim(CASE WHEN section_no IS NULL OR rtrim(section_no) = '' THEN '0' ELSE section_no END)) AS s
  FROM party_sections WHERE role = 'Underwriter' AND lead = true
)
SELECT DISTINCT b.section_key FROM party_sections b JOIN lead l
  ON upper(rtrim(b.umr)) = l.u
 AND upper(rtrim(CASE WHEN b.risk_code IS NULL OR rtrim(b.risk_code) = '' THEN '0' ELSE b.risk_code END)) = l.r
 AND upper(rtrim(CASE WHEN b.section_no IS NULL OR rtrim(b.section_no) = '' THEN '0' ELSE b.section_no END)) = l.s
WHERE b.role = 'TPA'
