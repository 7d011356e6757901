-- Claim rows of three listed periods.
SELECT DISTINCT id, Unique_Market_Reference_UMR, Reporting_Period_End_Date, modified_on FROM bdx_rows
WHERE Reporting_Period_End_Date IN (DATE '2022-02-28', DATE '2023-06-30', DATE '2024-12-31')
