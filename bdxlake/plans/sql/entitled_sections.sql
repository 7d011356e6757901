-- Sections each party caller may see; Lead/Follow applies to underwriter callers.
WITH callers AS (
  SELECT request_id, upper(rtrim(uw_option)) AS opt,
    CASE upper(rtrim(role)) WHEN 'COVERHOLDER' THEN 'Coverholder' WHEN 'TPA' THEN 'TPA' WHEN 'UNDERWRITER' THEN 'Underwriter' END AS role,
    upper(rtrim(trim(unnest(string_split(role_value, ','))))) AS fname
  FROM export_requests
), roots AS (
  SELECT DISTINCT c.request_id, c.opt, p.role, p.id FROM callers c
  JOIN party_tree p ON p.role = c.role AND upper(rtrim(p.name)) = c.fname AND p.parent_id IS NULL
), aliases AS (
  SELECT DISTINCT r.request_id, r.opt, r.role, ch.id FROM roots r JOIN party_tree ch ON ch.role = r.role AND ch.parent_id = r.id
)
SELECT DISTINCT a.request_id, b.section_key FROM aliases a
JOIN party_sections b ON b.role = a.role AND b.party_id = a.id
WHERE a.role <> 'Underwriter' OR coalesce(a.opt, '') NOT IN ('LEAD', 'FOLLOW')
   OR (a.opt = 'LEAD' AND b.lead = true) OR (a.opt = 'FOLLOW' AND b.lead = false)
