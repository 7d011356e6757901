-- Per request, sections shared by every selected role that matched; one unrestricted row when none did.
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
), named AS (
  SELECT DISTINCT s.request_id, t.role, t.id FROM selected s
  JOIN party_tree t ON t.role = s.role AND upper(rtrim(t.name)) = s.fname
), aliases AS (
  SELECT DISTINCT n.request_id, n.role, c.id FROM named n JOIN party_tree c ON c.role = n.role AND c.parent_id = n.id
), secs AS (
  SELECT DISTINCT a.request_id, a.role, upper(rtrim(b.section_key)) AS fkey, b.section_key
  FROM aliases a JOIN party_sections b ON b.role = a.role AND b.party_id = a.id
), need AS (
  SELECT request_id, count(DISTINCT role) AS n FROM secs GROUP BY 1
), have AS (
  SELECT request_id, fkey, count(DISTINCT role) AS n, min(section_key) AS section_key FROM secs GROUP BY 1, 2
)
SELECT h.request_id, true AS restricted, h.section_key FROM have h JOIN need USING (request_id) WHERE h.n = need.n
UNION ALL
SELECT request_id, false, NULL FROM export_requests
WHERE json_valid(parameters) AND json_type(parameters) = 'ARRAY' AND request_id NOT IN (SELECT request_id FROM need)
