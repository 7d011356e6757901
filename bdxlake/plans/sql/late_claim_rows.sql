-- Claim rows per period loaded more than 60 days after the period ended.
SELECT Reporting_Period_End_Date, count(*) AS rows,
  count(*) FILTER (WHERE date_diff('day', Reporting_Period_End_Date, CAST(modified_on AS DATE)) > 60) AS late,
  CAST(max(date_diff('day', Reporting_Period_End_Date, CAST(modified_on AS DATE))) AS INTEGER) AS max_delay_days
FROM (SELECT DISTINCT id, Reporting_Period_End_Date, modified_on FROM bdx_rows WHERE Reporting_Period_End_Date IS NOT NULL)
GROUP BY 1
