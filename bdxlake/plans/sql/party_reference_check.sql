-- Bridged parties that do not exist or whose parent does not exist.
WITH bridged AS (
  SELECT role, party_id, count(DISTINCT section_key) AS sections FROM party_sections GROUP BY 1, 2
)
SELECT DISTINCT b.role, b.party_id,
  CASE WHEN p.id IS NULL THEN 'unknown_party' ELSE 'missing_parent' END AS issue, b.sections
FROM bridged b
LEFT JOIN party_tree p ON p.role = b.role AND p.id = b.party_id
LEFT JOIN party_tree q ON q.role = b.role AND q.id = p.parent_id
WHERE p.id IS NULL OR (p.parent_id IS NOT NULL AND q.id IS NULL)
