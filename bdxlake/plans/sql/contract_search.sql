-- Register rows whose codes match LIKE '%b0[1-4]_7%', letters ignoring case.
SELECT DISTINCT id, umr FROM umr_register
WHERE regexp_matches(lower(umr), 'b0[1-4].7') OR regexp_matches(lower(risk_code), 'b0[1-4].7')
   OR regexp_matches(lower(section_no), 'b0[1-4].7') OR regexp_matches(lower(cat_code), 'b0[1-4].7')
