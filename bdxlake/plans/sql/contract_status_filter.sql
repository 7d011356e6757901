-- Inactive register rows with a known FCP status.
SELECT DISTINCT * FROM umr_register WHERE bdx_status = false AND fcp_status IN (true, false)
