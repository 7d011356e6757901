-- Re-delivered copies per UMR.
SELECT Unique_Market_Reference_UMR, count(*) AS rows, count(DISTINCT id) AS ids, count(*) - count(DISTINCT id) AS copies
FROM bdx_rows GROUP BY 1 HAVING count(*) - count(DISTINCT id) > 0
