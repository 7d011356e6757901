-- Underwriter bridge rows in a follow position.
SELECT DISTINCT party_id, section_key FROM party_sections WHERE role = 'Underwriter' AND lead = false
