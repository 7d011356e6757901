-- Claim rows collapsed on UMR, period, status and indemnity reserve.
SELECT DISTINCT Unique_Market_Reference_UMR, Reporting_Period_End_Date, Claim_Status, Reserve_Indemnity FROM bdx_rows
