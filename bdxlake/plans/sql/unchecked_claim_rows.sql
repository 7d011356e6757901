-- Claim rows per UMR that no check names.
SELECT Unique_Market_Reference_UMR, count(*) AS rows,
  count(*) FILTER (WHERE id NOT IN (SELECT data_row_id FROM integrity_checks)) AS unchecked
FROM (SELECT DISTINCT Unique_Market_Reference_UMR, id FROM bdx_rows) GROUP BY 1
