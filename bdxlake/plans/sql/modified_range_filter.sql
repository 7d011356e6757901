-- Claim rows loaded from 2023-10-01 to 2024-03-31, both days included.
SELECT DISTINCT id, Unique_Market_Reference_UMR, Reporting_Period_End_Date, modified_on FROM bdx_rows
WHERE CAST(modified_on AS DATE) BETWEEN DATE '2023-10-01' AND DATE '2024-03-31'
