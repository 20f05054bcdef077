-- Latest figure of each line and fiscal date, with the line's latest definition and the figure before.
WITH lines AS (
  SELECT *, lag(numericValue) OVER (PARTITION BY code, reportType, modelType, itemCode ORDER BY fiscalDate) AS previous_value
  FROM (SELECT *, row_number() OVER (PARTITION BY code, reportType, modelType, itemCode, fiscalDate
               ORDER BY fk_date DESC, modifiedDate DESC, numericValue DESC NULLS LAST) AS rn FROM statement_feed)
  WHERE rn = 1),
names AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY modelType, itemCode
               ORDER BY fk_date DESC, displayOrder DESC, formType DESC, itemVnName DESC) AS rn FROM model_feed)
  WHERE rn = 1)
SELECT l.code, l.reportType AS report_type, l.modelType AS model_type, l.itemCode AS item_code,
       CAST(l.fiscalDate AS DATE) AS fiscal_date, n.formType AS form_type, n.itemVnName AS item_name,
       n.displayOrder AS display_order, l.numericValue AS value, previous_value,
       100 * (l.numericValue - previous_value) / nullif(abs(previous_value), 0) AS change_pct
FROM lines l LEFT JOIN names n ON n.modelType = l.modelType AND n.itemCode = l.itemCode
