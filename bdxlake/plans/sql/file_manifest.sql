-- Rows per report file of the screened admin by-UMR export grouped by coverholder,
-- counted before the final de-duplication.
WITH ex0 AS (
  SELECT *,
    CASE WHEN Risk_Code IS NULL OR rtrim(Risk_Code) = '' THEN '0' ELSE Risk_Code END AS n_rc,
    CASE WHEN Lloyds_Cat_Code IS NULL OR rtrim(Lloyds_Cat_Code) = '' THEN '0' ELSE Lloyds_Cat_Code END AS n_cc,
    CASE WHEN Section_No IS NULL OR rtrim(Section_No) = '' THEN '0' ELSE Section_No END AS n_sn,
    CASE WHEN Settlement_Currency IS NULL OR rtrim(Settlement_Currency) = '' THEN '0' ELSE Settlement_Currency END AS n_cur,
    CASE WHEN Year_of_Account IS NULL THEN '0' ELSE CAST(Year_of_Account AS VARCHAR) END AS n_yr
  FROM bdx_rows
  WHERE upper(rtrim(UMR_Risk_Cat_Section)) IN (SELECT upper(rtrim(umr_rc_cc_sn)) FROM umr_register WHERE bdx_status = true)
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
), rows AS (
  SELECT s.*, r.name AS Coverholder,
    Unique_Market_Reference_UMR || '_' || n_rc || '_' || n_cc || '_' || n_sn || '_' || n_cur || '_' || n_yr AS bdx_key
  FROM screened s LEFT JOIN resolved r
    ON r.pk = upper(rtrim(upper(s.Coverholder_Name) || '_' || s.Unique_Market_Reference_UMR || '_' || s.n_rc || '_' || s.n_sn))
)
SELECT Reporting_Period_End_Date, 'RptDate-' || strftime(Reporting_Period_End_Date, '%Y-%m-%d') AS Reporting_Period_End_Date_Folder,
  coalesce(CASE WHEN Coverholder <> 'None' THEN Coverholder END, '') AS Group_By_Selection_Folder,
  Coverholder || '-' || replace(coalesce(Unique_Market_Reference_UMR, '0'), '_', '-') || '-(RptDate-'
    || strftime(Reporting_Period_End_Date, '%Y-%m-%d') || ')' AS FileName,
  Unique_Market_Reference_UMR AS umr, Coverholder, count(*) AS RowsNumber
FROM rows
WHERE Reporting_Period_End_Date IS NOT NULL
GROUP BY ALL
