-- Dense number of each distinct by-section file name, ignoring folders.
WITH names AS (
  SELECT DISTINCT replace(CASE WHEN Section_No IS NULL OR rtrim(Section_No) = '' THEN '0' ELSE Section_No END, '_', '-')
    || '-(RptDate-' || strftime(Reporting_Period_End_Date, '%Y-%m-%d') || ')' AS FileName
  FROM bdx_rows WHERE Reporting_Period_End_Date IS NOT NULL
)
SELECT FileName, dense_rank() OVER (ORDER BY FileName COLLATE "C") AS FileNumber FROM names
