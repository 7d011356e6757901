-- Folders and file name of each claim row, by section number, grouped by broker.
SELECT DISTINCT id, 'RptDate-' || strftime(Reporting_Period_End_Date, '%Y-%m-%d') AS Reporting_Period_End_Date_Folder,
  coalesce(substr(Unique_Market_Reference_UMR, 1, 5), '') AS Group_By_Selection_Folder,
  replace(CASE WHEN Section_No IS NULL OR rtrim(Section_No) = '' THEN '0' ELSE Section_No END, '_', '-')
    || '-(RptDate-' || strftime(Reporting_Period_End_Date, '%Y-%m-%d') || ')' AS FileName
FROM bdx_rows WHERE Reporting_Period_End_Date IS NOT NULL
