-- Claim rows of the listed UMRs, ignoring case and trailing spaces.
SELECT DISTINCT id, Unique_Market_Reference_UMR, Reporting_Period_End_Date, modified_on FROM bdx_rows
WHERE upper(rtrim(Unique_Market_Reference_UMR)) IN ('B0417KTR2100042', 'NO-SUCH-UMR')
