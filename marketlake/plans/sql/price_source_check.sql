-- Closing prices by quote and by trade history on 2024-12-19 of listed securities and live warrants.
WITH stocks AS (
  SELECT sec_code AS code, company_id FROM securities s
  WHERE sec_type IN ('STOCK', 'IFC', 'ETF') AND exchange_code IN ('HOSTC', 'HNX', 'UPCOM')
    AND EXISTS (SELECT 1 FROM listing_status l WHERE l.company_id = s.company_id AND l.ipo_status_type IN ('IPO3.6', 'IPO4.5', 'IPO5.5')
                AND l.effective_date <= DATE '2024-12-20' AND (l.expiration_date IS NULL OR l.expiration_date >= DATE '2024-12-20'))),
listed_next AS (
  SELECT company_id, base_price AS first_price FROM listing_status WHERE ipo_status_type IN ('IPO3.6', 'IPO4.5', 'IPO5.5') AND effective_date = DATE '2024-12-20'
  QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY locale = 'VN' DESC, status_id) = 1),
quotes AS (
  SELECT 'stock' AS kind, code, floor_code, basic_price, close_price, average_price FROM quote_snapshot
  UNION SELECT 'warrant', code, floor_code, basic_price, close_price, average_price FROM closing_board WHERE trade_date = DATE '2024-12-19'),
quoted AS (
  SELECT kind, code, true AS found, CASE
    WHEN floor_code = '03' THEN round(round(CASE WHEN average_price = 0 THEN basic_price ELSE average_price END, 0) / 100) * 100
    ELSE round(CASE WHEN close_price = 0 THEN basic_price ELSE close_price END, 0) END AS price
  FROM quotes),
history AS (
  SELECT DISTINCT 'stock' AS kind, sec_code AS code, true AS found, 1000 * CASE exchange_code
    WHEN 'UPCOM' THEN round(average_price, 1) WHEN 'HNX' THEN round(close_price, 1) WHEN 'HOSTC' THEN round(close_price, 3) END AS price
  FROM daily_bars WHERE trans_date = DATE '2024-12-19'
  UNION SELECT 'warrant', derivative_code, true, close_price FROM derivative_trades WHERE trans_date = DATE '2024-12-19'),
v AS (SELECT DISTINCT *, CAST(split_part(exercise_ratio, ':', 1) AS DOUBLE) AS ratio FROM derivative_terms WHERE derivative_type = 'CW'),
warrants AS (
  SELECT derivative_code AS code, underlying_asset, issue_price, ratio AS r1, first_trading_date, in_force FROM (
    SELECT *, effective_date <= DATE '2024-12-20' AND (expiry_date IS NULL OR expiry_date >= DATE '2024-12-20') AS in_force FROM v)
  QUALIFY row_number() OVER (PARTITION BY derivative_code ORDER BY in_force DESC, effective_date DESC) = 1
    AND first_trading_date <= DATE '2024-12-20' AND last_trading_date > DATE '2024-12-20'),
versions AS (SELECT derivative_code AS code, min(effective_date) AS d0, arg_min(ratio, effective_date) AS r0 FROM v GROUP BY 1),
started AS (
  SELECT code, r0, r1, issue_price,
         (SELECT arg_max(close_price, trans_date) FROM daily_bars b WHERE b.sec_code = underlying_asset AND trans_date < d0) AS s0,
         (SELECT arg_max(close_price, trans_date) FROM daily_bars b WHERE b.sec_code = underlying_asset AND trans_date < DATE '2024-12-20') AS s1
  FROM warrants JOIN versions USING (code) WHERE first_trading_date = DATE '2024-12-20' AND in_force),
codes AS (
  SELECT 'stock' AS kind, code, first_price FROM stocks LEFT JOIN listed_next USING (company_id)
  UNION ALL SELECT 'warrant', code, round(issue_price * (s1 / s0) * (r0 / r1) / 10) * 10 FROM warrants LEFT JOIN started USING (code, issue_price, r1)),
both_sources AS (
  SELECT c.code, CAST(CASE WHEN q.found THEN q.price ELSE first_price END AS DECIMAL(20,4)) AS quote_price,
         CAST(CASE WHEN h.found THEN h.price ELSE first_price END AS DECIMAL(20,4)) AS history_price
  FROM codes c LEFT JOIN quoted q USING (kind, code) LEFT JOIN history h USING (kind, code))
SELECT *, quote_price - history_price AS price_gap FROM both_sources
