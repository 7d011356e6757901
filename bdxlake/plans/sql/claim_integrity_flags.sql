-- Check results of claim rows; unchecked rows drop out.
SELECT DISTINCT r.id, k.Critical_Error_Flag, k.Non_Critical_Flag
FROM bdx_rows r JOIN integrity_checks k ON k.data_row_id = r.id
