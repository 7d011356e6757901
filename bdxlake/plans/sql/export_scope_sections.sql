-- Per request, sections bridged to the direct children of any selected root party.
WITH p AS (
  SELECT request_id, unnest(CAST(json(parameters) AS JSON[])) AS obj FROM export_requests
  WHERE json_valid(parameters) AND json_type(parameters) = 'ARRAY'
), items AS (
  SELECT request_id, obj ->> 'name' AS name,
    CASE WHEN json_type(obj -> 'value') = 'ARRAY' THEN
           CASE WHEN json_array_length(obj -> 'value') = 0 THEN [''] ELSE CAST(obj -> 'value' AS VARCHAR[]) END
         ELSE string_split(obj ->> 'value', ',') END AS vals
  FROM p
), selected AS (
  SELECT request_id,
    CASE name WHEN 'TPA_Name' THEN 'TPA' WHEN 'Coverholder_Name' THEN 'Coverholder' WHEN 'Underwriter_Name' THEN 'Underwriter' END AS role,
    upper(rtrim(trim(translate(v, chr(10) || chr(13) || chr(9) || chr(160), '    '), ' '))) AS fname
  FROM (SELECT request_id, name, unnest(vals) AS v FROM items)
  WHERE name IN ('TPA_Name', 'Coverholder_Name', 'Underwriter_Name')
), roots AS (
  SELECT DISTINCT s.request_id, t.role, t.id FROM selected s
  JOIN party_tree t ON t.role = s.role AND upper(rtrim(t.name)) = s.fname AND t.parent_id IS NULL
), aliases AS (
  SELECT DISTINCT r.request_id, r.role, c.id FROM roots r JOIN party_tree c ON c.role = r.role AND c.parent_id = r.id
)
SELECT DISTINCT a.request_id, b.section_key FROM aliases a JOIN party_sections b ON b.role = a.role AND b.party_id = a.id
