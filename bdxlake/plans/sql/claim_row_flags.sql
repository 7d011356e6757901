-- Reserve and claim-status flags of every claim row.
SELECT DISTINCT id,
  CASE WHEN coalesce(Reserve_Indemnity = 0, false) AND coalesce(Reserve_Fees = 0, false)
        AND coalesce(Reserve_Expenses = 0, false) AND coalesce(Reserve_Attorney_Coverage_Fees = 0, false)
        AND coalesce(Reserve_Adjusters_Fees = 0, false) AND coalesce(Reserve_TPA_Fees = 0, false)
       THEN 0 ELSE 1 END AS ReserveFlag,
  CASE WHEN lower(rtrim(Claim_Status)) IN ('c','cl','clre','closed','re-closed','withdrawn','denied') THEN 0 ELSE 1 END AS ClaimStatusFlag
FROM bdx_rows
