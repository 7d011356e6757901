-- Newest version of every claim row id across the base rows and the corrections feed; an update wins a tie.
WITH v AS (
  SELECT *, 0 AS src FROM bdx_rows UNION ALL SELECT *, 1 AS src FROM bdx_row_updates
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY modified_on DESC, src DESC) AS rn FROM v
)
SELECT * EXCLUDE (src, rn) FROM ranked WHERE rn = 1
