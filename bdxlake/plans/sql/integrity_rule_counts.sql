-- Distinct failing claim rows per period and rule.
WITH fails AS (SELECT DISTINCT data_row_id AS id, unnest(failed_rules) AS rule FROM integrity_checks)
SELECT r.Reporting_Period_End_Date, f.rule, count(DISTINCT f.id) AS failures
FROM fails f JOIN (SELECT DISTINCT id, Reporting_Period_End_Date FROM bdx_rows) r ON r.id = f.id
GROUP BY 1, 2
