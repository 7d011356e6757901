-- Canonical Coverholder name of each claim row through the section bridge.
WITH resolved AS (
  SELECT DISTINCT upper(rtrim(b.party_section_key)) AS pk,
    CASE WHEN c.parent_id IS NULL THEN c.name WHEN p.id IS NULL THEN 'Missing' ELSE p.name END AS name
  FROM party_sections b
  JOIN party_tree c ON c.role = 'Coverholder' AND c.id = b.party_id
  LEFT JOIN party_tree p ON p.role = 'Coverholder' AND p.id = c.parent_id
  WHERE b.role = 'Coverholder'
), rows AS (
  SELECT DISTINCT id, upper(rtrim(upper(Coverholder_Name) || '_' || Unique_Market_Reference_UMR || '_' ||
    CASE WHEN Risk_Code IS NULL OR rtrim(Risk_Code) = '' THEN '0' ELSE Risk_Code END || '_' ||
    CASE WHEN Section_No IS NULL OR rtrim(Section_No) = '' THEN '0' ELSE Section_No END)) AS lk
  FROM bdx_rows
)
SELECT DISTINCT r.id, x.name AS Coverholder FROM rows r LEFT JOIN resolved x ON x.pk = r.lk
