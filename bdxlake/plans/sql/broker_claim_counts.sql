-- Distinct UMRs, claims and rows per broker (first five UMR characters).
SELECT substr(Unique_Market_Reference_UMR, 1, 5) AS Broker,
  count(DISTINCT Unique_Market_Reference_UMR) AS umrs, count(DISTINCT Claim_Reference) AS claims,
  count(DISTINCT id) AS rows
FROM bdx_rows GROUP BY 1
