-- Register rows of broker B0870 whose contract began in 2023.
SELECT DISTINCT id, umr, risk_code, section_no, cat_code FROM umr_register
WHERE umr ILIKE '%B0870___23%' OR risk_code ILIKE '%B0870___23%' OR section_no ILIKE '%B0870___23%' OR cat_code ILIKE '%B0870___23%'
