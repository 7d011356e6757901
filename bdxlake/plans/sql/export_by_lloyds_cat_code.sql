-- Admin export with one file per lloyds_cat_code value and period; sums per value across every exported UMR.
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
), pairs AS (
  SELECT DISTINCT Unique_Market_Reference_UMR AS umr, n_cc AS k FROM ex
), s AS (
  SELECT p.k,
    sum(t.amount) FILTER (WHERE t.reporting_period_end_date >= anchor.a AND t.reporting_period_end_date < anchor.b) AS cur,
    sum(t.amount) FILTER (WHERE t.reporting_period_end_date < anchor.a) AS prev
  FROM pairs p JOIN billing_entries t
    ON upper(rtrim(t.umr)) = upper(rtrim(p.umr))
   AND upper(rtrim(CASE WHEN t.cat_code IS NULL OR rtrim(t.cat_code) = '' THEN '0' ELSE t.cat_code END)) = upper(rtrim(p.k)), anchor
  GROUP BY 1
)
SELECT DISTINCT dense_rank() OVER (ORDER BY replace(ex.n_cc, '_', '-') || '-(RptDate-' || d || ')') AS FileNumber,
  'RptDate-' || d AS Reporting_Period_End_Date_Folder, '' AS Group_By_Selection_Folder,
  replace(ex.n_cc, '_', '-') || '-(RptDate-' || d || ')' AS FileName,
  Unique_Market_Reference_UMR, Reporting_Period_End_Date, bdx_key AS BDX_Key,
  CAST(coalesce(s.cur, 0) AS DECIMAL(28,2)) AS current_month_sum, CAST(coalesce(s.prev, 0) AS DECIMAL(28,2)) AS previous_month_sum
FROM ex LEFT JOIN s ON s.k = ex.n_cc
