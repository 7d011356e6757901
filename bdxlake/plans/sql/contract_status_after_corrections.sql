-- Reserve and open-claim status per BDX key over the newest version of every claim row.
WITH versions AS (
  SELECT *, 0 AS source_rank FROM bdx_rows UNION ALL SELECT *, 1 AS source_rank FROM bdx_row_updates
), newest AS (
  SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_on DESC, source_rank DESC) = 1
), flags AS (
  SELECT Unique_Market_Reference_UMR
    || '_' || CASE WHEN Risk_Code IS NULL OR rtrim(Risk_Code) = '' THEN '0' ELSE Risk_Code END
    || '_' || CASE WHEN Lloyds_Cat_Code IS NULL OR rtrim(Lloyds_Cat_Code) = '' THEN '0' ELSE Lloyds_Cat_Code END
    || '_' || CASE WHEN Section_No IS NULL OR rtrim(Section_No) = '' THEN '0' ELSE Section_No END
    || '_' || CASE WHEN Settlement_Currency IS NULL OR rtrim(Settlement_Currency) = '' THEN '0' ELSE Settlement_Currency END
    || '_' || coalesce(CAST(Year_of_Account AS VARCHAR), '0') AS bdx_key,
    CASE WHEN Reserve_Indemnity = 0 AND Reserve_Fees = 0 AND Reserve_Expenses = 0 AND Reserve_Attorney_Coverage_Fees = 0
      AND Reserve_Adjusters_Fees = 0 AND Reserve_TPA_Fees = 0 THEN '0' ELSE '1' END AS r,
    CASE WHEN lower(rtrim(Claim_Status)) IN ('c', 'cl', 'clre', 'closed', 're-closed', 'withdrawn', 'denied') THEN '0' ELSE '1' END AS c
  FROM newest
)
SELECT bdx_key,
  CASE WHEN min(r) = max(r) THEN min(r) ELSE '0,1' END AS reserve_status,
  CASE WHEN min(c) = max(c) THEN min(c) ELSE '0,1' END AS claim_status
FROM flags WHERE bdx_key IS NOT NULL GROUP BY bdx_key
