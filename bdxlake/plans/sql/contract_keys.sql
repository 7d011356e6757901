-- The nine contract keys of every claim row.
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
)
SELECT DISTINCT id,
  Unique_Market_Reference_UMR AS umr, n_sn AS sn, n_cc AS cc,
  Unique_Market_Reference_UMR || '_' || n_rc AS umr_rc,
  Unique_Market_Reference_UMR || '_' || n_cc AS umr_cc,
  Unique_Market_Reference_UMR || '_' || n_rc || '_' || n_cc AS umr_rc_cc,
  Unique_Market_Reference_UMR || '_' || n_rc || '_' || n_sn AS umr_rc_sn,
  Unique_Market_Reference_UMR || '_' || n_rc || '_' || n_cc || '_' || n_sn AS umr_rc_cc_sn,
  Unique_Market_Reference_UMR || '_' || n_rc || '_' || n_cc || '_' || n_sn || '_' || n_cur || '_' || n_yr AS bdx_key
FROM keyed
