-- Worst-flag labels each request's switches let through.
WITH f AS (
  SELECT request_id, CAST(json(flags) AS JSON[]) AS arr FROM export_requests
  WHERE json_valid(flags) AND json_type(flags) = 'ARRAY'
), e AS (
  SELECT request_id, len(arr) AS n,
    (SELECT max(TRY_CAST(x ->> 'value' AS INTEGER)) FROM (SELECT unnest(arr) AS x) WHERE x ->> 'name' = 'Critical_Error_Flag') AS crit,
    (SELECT count(*) FROM (SELECT unnest(arr) AS x) WHERE x ->> 'name' = 'Critical_Error_Flag') AS has_crit,
    (SELECT max(TRY_CAST(x ->> 'value' AS INTEGER)) FROM (SELECT unnest(arr) AS x) WHERE x ->> 'name' = 'Non_Critical_Flag') AS non,
    (SELECT count(*) FROM (SELECT unnest(arr) AS x) WHERE x ->> 'name' = 'Non_Critical_Flag') AS has_non,
    (SELECT coalesce(list(DISTINCT x ->> 'name'), []) FROM (SELECT unnest(arr) AS x) WHERE TRY_CAST(x ->> 'value' AS INTEGER) = 1) AS on_names
  FROM f
)
SELECT request_id, n > 0 AS screened,
  CASE WHEN n = 0 THEN CAST([] AS VARCHAR[])
       ELSE list_sort(list_distinct(
         CASE WHEN has_crit > 0 AND has_non > 0 AND crit = 0 AND non = 0 THEN ['No Flag']
              WHEN has_crit > 0 AND has_non > 0 AND crit = 0 AND non = 1 THEN ['No Flag', 'Non_Critical_Flag']
              WHEN has_crit > 0 AND has_non > 0 AND crit = 1 AND non = 0 THEN ['Critical_Error_Flag', 'No Flag']
              ELSE on_names END)) END AS labels
FROM e
