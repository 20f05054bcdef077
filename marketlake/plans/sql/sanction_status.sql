-- Sanction status on 2024-12-20 (a Friday) of each listed security.
WITH u AS (
  SELECT s.sec_code, s.company_id, s.exchange_code FROM securities s
  WHERE s.sec_type IN ('STOCK', 'IFC', 'ETF') AND s.exchange_code IN ('HOSTC', 'HNX', 'UPCOM')
    AND EXISTS (SELECT 1 FROM listing_status l WHERE l.company_id = s.company_id
                AND l.ipo_status_type IN ('IPO3.6', 'IPO4.5', 'IPO5.5') AND l.effective_date <= DATE '2024-12-20'
                AND (l.expiration_date IS NULL OR l.expiration_date >= DATE '2024-12-20'))),
r AS (
  SELECT company_id, arg_max(ipo_status_type, (effective_date, ipo_status_type = 'IPO6.3', status_id)) AS kind
  FROM listing_status
  WHERE ipo_status_type IN ('IPO6.1', 'IPO6.3') AND effective_date <= DATE '2024-12-20'
    AND (expiration_date IS NULL OR expiration_date >= DATE '2024-12-20')
  GROUP BY company_id)
SELECT u.sec_code,
       CASE WHEN r.kind IS NULL THEN 'NRM' WHEN r.kind = 'IPO6.3' THEN 'SUS'
            WHEN u.exchange_code = 'HOSTC' THEN 'TFR' ELSE 'NRM' END AS sanction_status
FROM u LEFT JOIN r ON r.company_id = u.company_id
