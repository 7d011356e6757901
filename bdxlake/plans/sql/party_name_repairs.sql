-- Names unknown to the bridge for their section, with the nearest names that it knows there.
WITH rows_once AS (
  SELECT DISTINCT id, TPA_Name, Coverholder_Name, upper(rtrim(concat_ws('_', Unique_Market_Reference_UMR,
      CASE WHEN coalesce(rtrim(Risk_Code), '') = '' THEN '0' ELSE Risk_Code END,
      CASE WHEN coalesce(rtrim(Section_No), '') = '' THEN '0' ELSE Section_No END))) AS section_key
  FROM bdx_rows WHERE rtrim(Unique_Market_Reference_UMR) <> ''
), names AS (
  SELECT 'TPA' AS role, section_key, upper(TPA_Name) AS raw_name FROM rows_once
  UNION ALL SELECT 'Coverholder', section_key, upper(Coverholder_Name) FROM rows_once
), unresolved AS (
  SELECT role, section_key, raw_name, count(*) AS claim_rows FROM names n
  WHERE rtrim(raw_name) <> '' AND NOT EXISTS (
    SELECT 1 FROM party_sections b WHERE b.role = n.role AND upper(rtrim(b.party_section_key)) = n.raw_name || '_' || n.section_key)
  GROUP BY ALL
), candidates AS (
  SELECT DISTINCT role, upper(rtrim(b.section_key)) AS section_key, p.name
  FROM party_sections b JOIN party_tree p USING (role) WHERE p.id = b.party_id
), edits AS (
  SELECT u.*, c.name, levenshtein(raw_name, upper(rtrim(c.name))) AS distance,
    min(levenshtein(raw_name, upper(rtrim(c.name)))) OVER (PARTITION BY role, section_key, raw_name) AS least
  FROM unresolved u LEFT JOIN candidates c USING (role, section_key)
)
SELECT role, section_key, raw_name, claim_rows, CAST(least AS INTEGER) AS distance,
  coalesce(list_sort(list(name) FILTER (name IS NOT NULL)), []) AS suggestions
FROM edits WHERE distance IS NOT DISTINCT FROM least GROUP BY ALL
