-- Claim rows before and after the corrections, compared by report (contract and period).
WITH before AS (
  SELECT DISTINCT * FROM bdx_rows
), after AS (
  SELECT * EXCLUDE (origin) FROM (
    SELECT *, 0 AS origin FROM bdx_rows UNION ALL BY NAME SELECT *, 1 AS origin FROM bdx_row_updates
  ) QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_on DESC, origin DESC) = 1
), old AS (
  SELECT id, upper(rtrim(Unique_Market_Reference_UMR)) AS umr, Reporting_Period_End_Date AS period,
    CAST(row_to_json(b) AS VARCHAR) AS content
  FROM (SELECT * EXCLUDE (modified_on) FROM before) b
  WHERE rtrim(Unique_Market_Reference_UMR) <> '' AND Reporting_Period_End_Date IS NOT NULL
), new AS (
  SELECT id, upper(rtrim(Unique_Market_Reference_UMR)) AS umr, Reporting_Period_End_Date AS period,
    CAST(row_to_json(a) AS VARCHAR) AS content
  FROM (SELECT * EXCLUDE (modified_on) FROM after) a
  WHERE rtrim(Unique_Market_Reference_UMR) <> '' AND Reporting_Period_End_Date IS NOT NULL
)
SELECT umr, period AS Reporting_Period_End_Date,
  count(*) FILTER (old.content <> new.content) AS changed_rows,
  count(*) FILTER (old.content IS NULL) AS added_rows,
  count(*) FILTER (new.content IS NULL) AS removed_rows
FROM old FULL JOIN new USING (id, umr, period)
GROUP BY umr, period
HAVING changed_rows + added_rows + removed_rows > 0
