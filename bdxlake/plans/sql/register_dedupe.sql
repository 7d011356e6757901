-- One row per register id.
SELECT DISTINCT * FROM umr_register
