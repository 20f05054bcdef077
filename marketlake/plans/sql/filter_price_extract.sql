-- Latest load's price rows for HOSE and HNX with dates in October 2024.
SELECT code, date, floor, close, fk_date FROM price_feed
WHERE fk_date = (SELECT max(fk_date) FROM price_feed)
  AND floor IN ('HOSE', 'HNX') AND TRY_CAST(date AS DATE) BETWEEN DATE '2024-10-01' AND DATE '2024-10-31'
