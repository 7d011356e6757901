-- Clean claim rows: one per id, with a UMR and a period.
SELECT DISTINCT * FROM bdx_rows
WHERE Unique_Market_Reference_UMR IS NOT NULL AND rtrim(Unique_Market_Reference_UMR) <> '' AND Reporting_Period_End_Date IS NOT NULL
