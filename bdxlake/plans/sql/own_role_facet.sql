-- Smallest bridged child name per named TPA parent (the two roots with the smallest ids).
WITH named AS (
  SELECT upper(rtrim(name)) AS fname FROM party_tree WHERE role = 'TPA' AND parent_id IS NULL ORDER BY id LIMIT 2
), parents AS (
  SELECT p.id, upper(rtrim(p.name)) AS fname FROM party_tree p JOIN named n ON upper(rtrim(p.name)) = n.fname WHERE p.role = 'TPA'
)
SELECT 'TPA' AS Field, min(c.name) AS FieldName FROM party_tree c JOIN parents p ON c.parent_id = p.id
WHERE c.role = 'TPA' AND c.id IN (SELECT party_id FROM party_sections WHERE role = 'TPA')
GROUP BY p.fname
