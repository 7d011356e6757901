-- Claim rows whose raw TPA and coverholder names are aliases of roots with id up to 15.
WITH aliases AS (
  SELECT DISTINCT ch.role, upper(rtrim(ch.name)) AS fname FROM party_tree r
  JOIN party_tree ch ON ch.role = r.role AND ch.parent_id = r.id
  WHERE r.parent_id IS NULL AND r.id <= 15 AND r.role IN ('TPA', 'Coverholder')
)
SELECT DISTINCT id, TPA_Name, Coverholder_Name FROM bdx_rows
WHERE upper(rtrim(TPA_Name)) IN (SELECT fname FROM aliases WHERE role = 'TPA')
  AND upper(rtrim(Coverholder_Name)) IN (SELECT fname FROM aliases WHERE role = 'Coverholder')
