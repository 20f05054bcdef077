-- Stocks, funds and ETFs on the three exchanges with a listing record in force on 2024-12-20.
SELECT s.sec_id, s.sec_code, s.company_id, s.sec_type, s.exchange_code
FROM securities s
WHERE s.sec_type IN ('STOCK', 'IFC', 'ETF') AND s.exchange_code IN ('HOSTC', 'HNX', 'UPCOM')
  AND EXISTS (
    SELECT 1 FROM listing_status l
    WHERE l.company_id = s.company_id AND l.ipo_status_type IN ('IPO3.6', 'IPO4.5', 'IPO5.5')
      AND l.effective_date <= DATE '2024-12-20'
      AND (l.expiration_date IS NULL OR l.expiration_date >= DATE '2024-12-20'))
