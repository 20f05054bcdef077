-- Reported values that changed between consecutive loads carrying the line.
WITH b AS (
  SELECT code, itemCode, reportType, modelType, fiscalDate, fk_date,
         arg_max(numericValue, (modifiedDate, numericValue)) AS value
  FROM statement_feed WHERE numericValue IS NOT NULL
  GROUP BY code, itemCode, reportType, modelType, fiscalDate, fk_date),
l AS (
  SELECT *, lag(fk_date) OVER w AS old_fk_date, lag(value) OVER w AS old_value
  FROM b WINDOW w AS (PARTITION BY code, itemCode, reportType, modelType, fiscalDate ORDER BY fk_date))
SELECT code, itemCode, reportType, modelType, fiscalDate, old_fk_date, fk_date AS new_fk_date, old_value, value AS new_value
FROM l WHERE old_fk_date IS NOT NULL AND old_value <> value
