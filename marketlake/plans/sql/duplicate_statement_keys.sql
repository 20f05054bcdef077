-- Statement rows after the first of each five-part line key within a load.
SELECT code, itemCode, reportType, modelType, fiscalDate, numericValue, modifiedDate, fk_date FROM (
  SELECT *, row_number() OVER (PARTITION BY code, itemCode, reportType, modelType, fiscalDate, fk_date
            ORDER BY modifiedDate DESC NULLS LAST, numericValue DESC NULLS LAST) AS rn
  FROM statement_feed) WHERE rn > 1
