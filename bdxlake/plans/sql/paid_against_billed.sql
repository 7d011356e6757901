-- Paid and billed amounts per BDX key and month; running totals by comparing months.
WITH claims AS (
  SELECT DISTINCT id, upper(rtrim(concat_ws('_', Unique_Market_Reference_UMR,
      CASE WHEN coalesce(rtrim(Risk_Code), '') = '' THEN '0' ELSE Risk_Code END,
      CASE WHEN coalesce(rtrim(Lloyds_Cat_Code), '') = '' THEN '0' ELSE Lloyds_Cat_Code END,
      CASE WHEN coalesce(rtrim(Section_No), '') = '' THEN '0' ELSE Section_No END,
      CASE WHEN coalesce(rtrim(Settlement_Currency), '') = '' THEN '0' ELSE Settlement_Currency END,
      coalesce(CAST(Year_of_Account AS VARCHAR), '0')))) AS bdx_key,
    CAST(date_trunc('month', Reporting_Period_End_Date) AS DATE) AS month,
    coalesce(Paid_This_Month_Indemnity, 0) + coalesce(Paid_This_Month_Fees, 0) AS paid
  FROM bdx_rows WHERE rtrim(Unique_Market_Reference_UMR) <> '' AND Reporting_Period_End_Date IS NOT NULL
), paid AS (
  SELECT bdx_key, month, sum(paid) AS paid FROM claims GROUP BY ALL
), billed AS (
  SELECT upper(rtrim(bdx_key)) AS bdx_key, CAST(date_trunc('month', reporting_period_end_date) AS DATE) AS month,
    coalesce(sum(amount), 0) AS billed
  FROM billing_entries WHERE rtrim(bdx_key) <> '' AND reporting_period_end_date IS NOT NULL GROUP BY ALL
), months AS (
  SELECT bdx_key, month, coalesce(paid, 0) AS paid, coalesce(billed, 0) AS billed FROM paid FULL JOIN billed USING (bdx_key, month)
), running AS (
  SELECT m.bdx_key, m.month, any_value(m.paid) AS paid, any_value(m.billed) AS billed,
    sum(e.paid) AS paid_to_date, sum(e.billed) AS billed_to_date
  FROM months m JOIN months e ON e.bdx_key = m.bdx_key AND e.month <= m.month GROUP BY m.bdx_key, m.month
)
SELECT *, paid_to_date - billed_to_date AS difference FROM running
