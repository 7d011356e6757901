-- Active register keys in sections that have a lead underwriter.
SELECT DISTINCT umr_rc_cc_sn FROM umr_register
WHERE bdx_status = true AND upper(rtrim(umr_rc_sn)) IN (
  SELECT upper(rtrim(section_key)) FROM party_sections WHERE role = 'Underwriter' AND lead = true)
