-- Every underwriter bridged to the section that a claim row's own columns name, or one NULL row.
WITH reg AS (
  SELECT DISTINCT upper(rtrim(umr)) AS umr,
    CASE WHEN risk_code IS NULL OR rtrim(risk_code) = '' THEN '0' ELSE upper(rtrim(risk_code)) END AS r,
    CASE WHEN section_no IS NULL OR rtrim(section_no) = '' THEN '0' ELSE upper(rtrim(section_no)) END AS s
  FROM umr_register
), uw AS (
  SELECT DISTINCT upper(rtrim(b.section_key)) AS section_key, p.name AS Underwriter FROM party_sections b
  JOIN reg ON reg.umr = upper(rtrim(b.umr))
   AND reg.r = CASE WHEN b.risk_code IS NULL OR rtrim(b.risk_code) = '' THEN '0' ELSE upper(rtrim(b.risk_code)) END
   AND reg.s = CASE WHEN b.section_no IS NULL OR rtrim(b.section_no) = '' THEN '0' ELSE upper(rtrim(b.section_no)) END
  JOIN party_tree p ON p.role = 'Underwriter' AND p.id = b.party_id
  WHERE b.role = 'Underwriter'
), c AS (
  SELECT DISTINCT id, upper(rtrim(Unique_Market_Reference_UMR
    || '_' || CASE WHEN Risk_Code IS NULL OR rtrim(Risk_Code) = '' THEN '0' ELSE Risk_Code END
    || '_' || CASE WHEN Section_No IS NULL OR rtrim(Section_No) = '' THEN '0' ELSE Section_No END)) AS section_key
  FROM bdx_rows
)
SELECT DISTINCT c.id, uw.Underwriter FROM c LEFT JOIN uw ON uw.section_key = c.section_key
