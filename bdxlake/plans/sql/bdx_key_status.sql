-- Reserve and open-claim status per BDX key over all claim rows.
WITH keyed AS (
  SELECT *,
    CASE WHEN Risk_Code IS NULL OR rtrim(Risk_Code) = '' THEN '0' ELSE Risk_Code END AS n_rc,
    CASE WHEN Lloyds_Cat_Code IS NULL OR rtrim(Lloyds_Cat_Code) = '' THEN '0' ELSE Lloyds_Cat_Code END AS n_cc,
    CASE WHEN Section_No IS NULL OR rtrim(Section_No) = '' THEN '0' ELSE Section_No END AS n_sn,
    CASE WHEN Settlement_Currency IS NULL OR rtrim(Settlement_Currency) = '' THEN '0' ELSE Settlement_Currency END AS n_cur,
    CASE WHEN Year_of_Account IS NULL THEN '0' ELSE CAST(Year_of_Account AS VARCHAR) END AS n_yr
  FROM bdx_rows
), keys AS (
  SELECT *,
    Unique_Market_Reference_UMR || '_' || n_rc || '_' || n_cc || '_' || n_sn || '_' || n_cur || '_' || n_yr AS bdx_key,
    Unique_Market_Reference_UMR || '_' || n_rc || '_' || n_sn AS section_key
  FROM keyed
), flagged AS (
  SELECT bdx_key,
    CASE WHEN coalesce(Reserve_Indemnity = 0, false) AND coalesce(Reserve_Fees = 0, false)
          AND coalesce(Reserve_Expenses = 0, false) AND coalesce(Reserve_Attorney_Coverage_Fees = 0, false)
          AND coalesce(Reserve_Adjusters_Fees = 0, false) AND coalesce(Reserve_TPA_Fees = 0, false)
         THEN 0 ELSE 1 END AS r,
    CASE WHEN lower(rtrim(Claim_Status)) IN ('c','cl','clre','closed','re-closed','withdrawn','denied') THEN 0 ELSE 1 END AS c
  FROM keys WHERE bdx_key IS NOT NULL
), status AS (
  SELECT bdx_key,
    CASE WHEN min(r) = max(r) THEN CAST(min(r) AS VARCHAR) ELSE '0,1' END AS reserve_status,
    CASE WHEN min(c) = max(c) THEN CAST(min(c) AS VARCHAR) ELSE '0,1' END AS claim_status
  FROM flagged GROUP BY bdx_key
)
SELECT bdx_key, reserve_status, claim_status FROM status
