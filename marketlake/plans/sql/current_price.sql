-- Current price of each listed security: quote, else the daily bar on 2024-12-19, else a listing starting 2024-12-20.
WITH u AS (
  SELECT s.sec_id, s.sec_code, s.company_id FROM securities s
  WHERE s.sec_type IN ('STOCK', 'IFC', 'ETF') AND s.exchange_code IN ('HOSTC', 'HNX', 'UPCOM')
    AND EXISTS (SELECT 1 FROM listing_status l WHERE l.company_id = s.company_id
                AND l.ipo_status_type IN ('IPO3.6', 'IPO4.5', 'IPO5.5') AND l.effective_date <= DATE '2024-12-20'
                AND (l.expiration_date IS NULL OR l.expiration_date >= DATE '2024-12-20'))),
q AS (
  SELECT code AS sec_code,
         CASE WHEN floor_code = '03'
              THEN round(round(CASE WHEN average_price = 0 THEN basic_price ELSE average_price END, 0), -2)
              ELSE round(CASE WHEN close_price = 0 THEN basic_price ELSE close_price END, 0) END AS price
  FROM quote_snapshot),
h AS (
  SELECT DISTINCT ON (sec_code) sec_code,
         CASE exchange_code WHEN 'UPCOM' THEN round(average_price, 1) WHEN 'HNX' THEN round(close_price, 1)
                            WHEN 'HOSTC' THEN round(close_price, 3) END * 1000 AS price
  FROM daily_bars WHERE trans_date = DATE '2024-12-19'),
l AS (
  SELECT s.sec_code, arg_max(l.base_price, (l.locale = 'VN', -l.status_id)) AS price
  FROM securities s JOIN listing_status l ON l.company_id = s.company_id
  WHERE l.ipo_status_type IN ('IPO3.6', 'IPO4.5', 'IPO5.5') AND l.effective_date = DATE '2024-12-20'
  GROUP BY s.sec_code)
SELECT u.sec_code,
       CAST(CASE WHEN q.sec_code IS NOT NULL THEN q.price WHEN h.sec_code IS NOT NULL THEN h.price
                 WHEN l.sec_code IS NOT NULL THEN l.price END AS DECIMAL(20, 4)) AS current_price,
       CASE WHEN q.sec_code IS NOT NULL THEN 'quote' WHEN h.sec_code IS NOT NULL THEN 'history'
            WHEN l.sec_code IS NOT NULL THEN 'listing' ELSE 'none' END AS source
FROM u LEFT JOIN q ON q.sec_code = u.sec_code LEFT JOIN h ON h.sec_code = u.sec_code LEFT JOIN l ON l.sec_code = u.sec_code
