-- Billing keys matching no claim row.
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
), claim_keys AS (SELECT DISTINCT upper(bdx_key) AS k FROM keys WHERE bdx_key IS NOT NULL)
SELECT upper(rtrim(bdx_key)) AS bdx_key, count(*) AS entries, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amount
FROM billing_entries
WHERE bdx_key IS NOT NULL AND upper(rtrim(bdx_key)) NOT IN (SELECT k FROM claim_keys)
GROUP BY 1
