-- Trade status on 2024-12-20 of each listed security: new, normal when traded, dormant on low volume.
WITH u AS (
  SELECT s.sec_code, s.company_id FROM securities s
  WHERE s.sec_type IN ('STOCK', 'IFC', 'ETF') AND s.exchange_code IN ('HOSTC', 'HNX', 'UPCOM')
    AND EXISTS (SELECT 1 FROM listing_status l WHERE l.company_id = s.company_id
                AND l.ipo_status_type IN ('IPO3.6', 'IPO4.5', 'IPO5.5') AND l.effective_date <= DATE '2024-12-20'
                AND (l.expiration_date IS NULL OR l.expiration_date >= DATE '2024-12-20'))),
f AS (SELECT company_id, min(effective_date) AS first_listed FROM listing_status
      WHERE ipo_status_type IN ('IPO3.6', 'IPO4.5', 'IPO5.5') GROUP BY company_id),
b AS (SELECT DISTINCT sec_code, exchange_code, trans_date, volume, put_through_volume FROM daily_bars
      WHERE trans_date BETWEEN DATE '2024-11-14' AND DATE '2024-12-18'),
liq AS (SELECT sec_code, exchange_code, max(trans_date) AS last_trade_date,
               sum(coalesce(volume, 0) + coalesce(put_through_volume, 0)) AS hist_volume
        FROM b GROUP BY sec_code, exchange_code),
l1 AS (SELECT sec_code, arg_max(exchange_code, (last_trade_date, exchange_code)) AS exchange_code,
              arg_max(hist_volume, (last_trade_date, exchange_code)) AS hist_volume
       FROM liq GROUP BY sec_code)
SELECT u.sec_code,
       CASE WHEN f.first_listed = DATE '2024-12-20' THEN 'NWE'
            WHEN q.nm_trading_qtty > 0 THEN 'NRM'
            WHEN l1.hist_volume < 100 AND l1.exchange_code = 'UPCOM' THEN 'SNE'
            WHEN l1.hist_volume < 100 THEN 'SLS'
            ELSE 'NRM' END AS trade_status
FROM u LEFT JOIN f ON f.company_id = u.company_id
LEFT JOIN quote_snapshot q ON q.code = u.sec_code
LEFT JOIN l1 ON l1.sec_code = u.sec_code
