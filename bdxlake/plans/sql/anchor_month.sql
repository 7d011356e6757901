-- Anchor month of the admin export: the month of its latest period, and the next month.
WITH keyed AS (
  SELECT *,
    CASE WHEN Risk_Code IS NULL OR rtrim(Risk_Code) = '' THEN '0' ELSE Risk_Code END AS n_rc,
    CASE WHEN Lloyds_Cat_Code IS NULL OR rtrim(Lloyds_Cat_Code) = '' THEN '0' ELSE Lloyds_Cat_Code END AS n_cc,
    CASE WHEN Section_No IS NULL OR rtrim(Section_No) = '' THEN '0' ELSE Section_No END AS n_sn,
    CASE WHEN Settlement_Currency IS NULL OR rtrim(Settlement_Currency) = '' THEN '0' ELSE Settlement_Currency END AS n_cur,
    CASE WHEN Year_of_Account IS NULL THEN '0' ELSE CAST(Year_of_Account AS VARCHAR) END AS n_yr
  FROM bdx_rows
  WHERE Reporting_Period_End_Date IS NOT NULL
    AND upper(rtrim(UMR_Risk_Cat_Section)) IN (SELECT upper(rtrim(umr_rc_cc_sn)) FROM umr_register WHERE bdx_status = true)
), ex AS (
  SELECT *, Unique_Market_Reference_UMR || '_' || n_rc || '_' || n_cc || '_' || n_sn || '_' || n_cur || '_' || n_yr AS bdx_key,
    strftime(Reporting_Period_End_Date, '%Y-%m-%d') AS d
  FROM keyed
), anchor AS (
  SELECT date_trunc('month', coalesce(max(Reporting_Period_End_Date), DATE '2099-01-01'))::DATE AS a,
         (date_trunc('month', coalesce(max(Reporting_Period_End_Date), DATE '2099-01-01')) + INTERVAL 1 MONTH)::DATE AS b
  FROM ex
)
SELECT a AS anchor_start, b AS anchor_end FROM anchor
