-- Versions of claim rows, each compared column by column with the id's version before.
WITH delivered AS (
  SELECT *, 0 AS source FROM bdx_rows UNION ALL BY NAME SELECT *, 1 AS source FROM bdx_row_updates
), versions AS (
  SELECT * FROM delivered QUALIFY row_number() OVER (PARTITION BY id, modified_on ORDER BY source DESC) = 1
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY modified_on) AS n FROM versions
), contents AS (
  SELECT id, n, CAST(COLUMNS(* EXCLUDE (id, n, modified_on, source)) AS VARCHAR) FROM numbered
), cells AS (
  FROM contents UNPIVOT INCLUDE NULLS (content FOR name IN (COLUMNS(* EXCLUDE (id, n))))
), changes AS (
  SELECT a.id, a.n, list_sort(list(a.name) FILTER (a.content IS DISTINCT FROM b.content)) AS names
  FROM cells a JOIN cells b ON b.id = a.id AND b.name = a.name AND b.n = a.n - 1 GROUP BY a.id, a.n
)
SELECT v.id, v.modified_on AS valid_from, f.modified_on AS valid_to,
  CASE WHEN v.n > 1 THEN coalesce(c.names, []) END AS changed_columns
FROM numbered v LEFT JOIN numbered f ON f.id = v.id AND f.n = v.n + 1 LEFT JOIN changes c ON c.id = v.id AND c.n = v.n
