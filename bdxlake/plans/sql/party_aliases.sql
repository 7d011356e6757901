-- Direct children of the root parties each party caller names.
WITH callers AS (
  SELECT request_id,
    CASE upper(rtrim(role)) WHEN 'COVERHOLDER' THEN 'Coverholder' WHEN 'TPA' THEN 'TPA' WHEN 'UNDERWRITER' THEN 'Underwriter' END AS role,
    upper(rtrim(trim(unnest(string_split(role_value, ','))))) AS fname
  FROM export_requests
), roots AS (
  SELECT DISTINCT c.request_id, p.role, p.id FROM callers c
  JOIN party_tree p ON p.role = c.role AND upper(rtrim(p.name)) = c.fname AND p.parent_id IS NULL
)
SELECT DISTINCT r.request_id, r.role, ch.id AS alias_id, ch.name AS alias_name
FROM roots r JOIN party_tree ch ON ch.role = r.role AND ch.parent_id = r.id
