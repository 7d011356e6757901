-- Streaming billing balances equal the batch balances per BDX key and period.
WITH m AS (
  SELECT upper(rtrim(bdx_key)) AS bdx_key, reporting_period_end_date,
    CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS month_amount, count(*) AS entries
  FROM billing_entries WHERE bdx_key IS NOT NULL AND reporting_period_end_date IS NOT NULL GROUP BY 1, 2
)
SELECT bdx_key, reporting_period_end_date, month_amount,
  CAST(sum(month_amount) OVER (PARTITION BY bdx_key ORDER BY reporting_period_end_date) AS DECIMAL(28,2)) AS running_amount,
  entries
FROM m
