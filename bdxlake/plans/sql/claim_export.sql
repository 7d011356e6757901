-- Export for a coverholder caller naming the two coverholder roots with the smallest ids:
-- their aliases' sections only, rows whose raw coverholder is one of those aliases, screened to
-- clean and non-critical UMR-period groups, one file per canonical coverholder, UMR and period,
-- grouped in folders by bridged underwriter, balances per UMR.
WITH callers AS (
  SELECT id FROM party_tree WHERE role = 'Coverholder' AND parent_id IS NULL ORDER BY id LIMIT 2
), caller_names AS (
  SELECT upper(rtrim(name)) AS fname FROM party_tree WHERE role = 'Coverholder' AND id IN (SELECT id FROM callers)
), roots AS (
  SELECT id FROM party_tree WHERE role = 'Coverholder' AND parent_id IS NULL AND upper(rtrim(name)) IN (SELECT fname FROM caller_names)
), aliases AS (
  SELECT id, upper(rtrim(name)) AS fname FROM party_tree WHERE role = 'Coverholder' AND parent_id IN (SELECT id FROM roots)
), scope AS (
  SELECT DISTINCT upper(rtrim(section_key)) AS sk FROM party_sections WHERE role = 'Coverholder' AND party_id IN (SELECT id FROM aliases)
), ex0 AS (
  SELECT *,
    CASE WHEN Risk_Code IS NULL OR rtrim(Risk_Code) = '' THEN '0' ELSE Risk_Code END AS n_rc,
    CASE WHEN Lloyds_Cat_Code IS NULL OR rtrim(Lloyds_Cat_Code) = '' THEN '0' ELSE Lloyds_Cat_Code END AS n_cc,
    CASE WHEN Section_No IS NULL OR rtrim(Section_No) = '' THEN '0' ELSE Section_No END AS n_sn,
    CASE WHEN Settlement_Currency IS NULL OR rtrim(Settlement_Currency) = '' THEN '0' ELSE Settlement_Currency END AS n_cur,
    CASE WHEN Year_of_Account IS NULL THEN '0' ELSE CAST(Year_of_Account AS VARCHAR) END AS n_yr
  FROM bdx_rows
  WHERE upper(rtrim(UMR_Risk_Cat_Section)) IN (
      SELECT upper(rtrim(umr_rc_cc_sn)) FROM umr_register WHERE bdx_status = true AND upper(rtrim(umr_rc_sn)) IN (SELECT sk FROM scope))
    AND upper(rtrim(Coverholder_Name)) IN (SELECT fname FROM aliases)
), labels AS (
  SELECT e.Unique_Market_Reference_UMR, e.Reporting_Period_End_Date,
    CASE WHEN max(k.Critical_Error_Flag) = 1 THEN 'Critical_Error_Flag'
         WHEN max(k.Critical_Error_Flag) = 0 AND max(CASE WHEN k.Critical_Error_Flag = 0 THEN k.Non_Critical_Flag END) = 1 THEN 'Non_Critical_Flag'
         ELSE 'No Flag' END AS Flag
  FROM ex0 e JOIN integrity_checks k ON k.data_row_id = e.id GROUP BY 1, 2
), kept AS (
  SELECT DISTINCT
    CASE WHEN Unique_Market_Reference_UMR IS NULL OR rtrim(Unique_Market_Reference_UMR) = '' THEN '0' ELSE Unique_Market_Reference_UMR END AS g0,
    CASE WHEN Reporting_Period_End_Date IS NULL THEN '0' ELSE CAST(Reporting_Period_End_Date AS VARCHAR) END AS g1
  FROM labels WHERE Flag IN ('No Flag', 'Non_Critical_Flag')
), screened AS (
  SELECT * FROM ex0 e WHERE EXISTS (
    SELECT 1 FROM kept WHERE kept.g0 = CASE WHEN e.Unique_Market_Reference_UMR IS NULL OR rtrim(e.Unique_Market_Reference_UMR) = '' THEN '0' ELSE e.Unique_Market_Reference_UMR END
      AND kept.g1 = CASE WHEN e.Reporting_Period_End_Date IS NULL THEN '0' ELSE CAST(e.Reporting_Period_End_Date AS VARCHAR) END)
), resolved AS (
  SELECT DISTINCT upper(rtrim(b.party_section_key)) AS pk,
    CASE WHEN c.parent_id IS NULL THEN c.name WHEN p.id IS NULL THEN 'Missing' ELSE p.name END AS name
  FROM party_sections b
  JOIN party_tree c ON c.role = 'Coverholder' AND c.id = b.party_id
  LEFT JOIN party_tree p ON p.role = 'Coverholder' AND p.id = c.parent_id
  WHERE b.role = 'Coverholder'
), reg AS (
  SELECT DISTINCT umr,
    CASE WHEN risk_code IS NULL OR rtrim(risk_code) = '' THEN '0' ELSE risk_code END AS r,
    CASE WHEN section_no IS NULL OR rtrim(section_no) = '' THEN '0' ELSE section_no END AS s
  FROM umr_register
), uw AS (
  SELECT DISTINCT b.section_key, p.name AS Underwriter FROM party_sections b
  JOIN reg ON upper(rtrim(reg.umr)) = upper(rtrim(b.umr))
   AND reg.r = CASE WHEN b.risk_code IS NULL OR rtrim(b.risk_code) = '' THEN '0' ELSE b.risk_code END
   AND reg.s = CASE WHEN b.section_no IS NULL OR rtrim(b.section_no) = '' THEN '0' ELSE b.section_no END
  JOIN party_tree p ON p.role = 'Underwriter' AND p.id = b.party_id
  WHERE b.role = 'Underwriter'
), with_uw AS (
  SELECT s.*, uw.Underwriter FROM screened s LEFT JOIN uw ON upper(rtrim(uw.section_key)) = upper(rtrim(s.Unique_Market_Reference_UMR || '_' || s.n_rc || '_' || s.n_sn))
), rows AS (
  SELECT s.*, r.name AS Coverholder,
    Unique_Market_Reference_UMR || '_' || n_rc || '_' || n_cc || '_' || n_sn || '_' || n_cur || '_' || n_yr AS bdx_key
  FROM with_uw s LEFT JOIN resolved r
    ON r.pk = upper(rtrim(upper(s.Coverholder_Name) || '_' || s.Unique_Market_Reference_UMR || '_' || s.n_rc || '_' || s.n_sn))
), anchor AS (
  SELECT date_trunc('month', coalesce(max(Reporting_Period_End_Date), DATE '2099-01-01'))::DATE AS a FROM rows
), sums AS (
  SELECT u.umr,
    sum(t.amount) FILTER (WHERE t.reporting_period_end_date >= anchor.a AND t.reporting_period_end_date < (anchor.a + INTERVAL 1 MONTH)::DATE) AS cur,
    sum(t.amount) FILTER (WHERE t.reporting_period_end_date < anchor.a) AS prev
  FROM (SELECT DISTINCT Unique_Market_Reference_UMR AS umr FROM rows) u
  JOIN billing_entries t ON upper(rtrim(t.umr)) = upper(rtrim(u.umr)), anchor
  GROUP BY 1
), named AS (
  SELECT r.*, 'RptDate-' || strftime(Reporting_Period_End_Date, '%Y-%m-%d') AS folder,
    Coverholder || '-' || replace(coalesce(Unique_Market_Reference_UMR, '0'), '_', '-') || '-(RptDate-'
      || strftime(Reporting_Period_End_Date, '%Y-%m-%d') || ')' AS FileName
  FROM rows r WHERE Reporting_Period_End_Date IS NOT NULL
), numbered AS (
  SELECT n.*, dense_rank() OVER (ORDER BY FileName COLLATE "C" NULLS FIRST) AS FileNumber FROM named n
)
SELECT DISTINCT FileNumber, folder AS Reporting_Period_End_Date_Folder,
  coalesce(CASE WHEN Underwriter <> 'None' THEN Underwriter END, '') AS Group_By_Selection_Folder, FileName,
  Coverholder_Name, TPA_Name, n.Unique_Market_Reference_UMR, Reporting_Period_End_Date, Risk_Code, Section_No,
  Settlement_Currency, Claim_Reference, Claim_Status, Reserve_Indemnity, Lloyds_Cat_Code, Total_Incurred, Year_of_Account,
  bdx_key AS BDX_Key,
  CAST(coalesce(s.cur, 0) AS DECIMAL(28,2)) AS current_month_sum, CAST(coalesce(s.prev, 0) AS DECIMAL(28,2)) AS previous_month_sum
FROM numbered n LEFT JOIN sums s ON s.umr = n.Unique_Market_Reference_UMR
