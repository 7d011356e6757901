-- Total incurred per year of account and months from the start of that year to the period.
SELECT Year_of_Account,
  CAST((year(Reporting_Period_End_Date) - Year_of_Account) * 12 + month(Reporting_Period_End_Date) - 1 AS INTEGER) AS development_month,
  count(*) AS rows, CAST(sum(Total_Incurred) AS DECIMAL(28,2)) AS incurred
FROM (SELECT DISTINCT id, Year_of_Account, Reporting_Period_End_Date, Total_Incurred FROM bdx_rows
      WHERE Year_of_Account IS NOT NULL AND Reporting_Period_End_Date IS NOT NULL AND Total_Incurred IS NOT NULL)
GROUP BY 1, 2
