-- Daily price of each underlying's front contract, adjusted backwards at every change of contract.
WITH contracts AS (
  SELECT derivative_code AS code, underlying_asset, first_trading_date AS f, last_trading_date AS l FROM derivative_versions
  WHERE derivative_type = 'FU' QUALIFY row_number() OVER (PARTITION BY derivative_code ORDER BY effective_date DESC) = 1),
prices AS (
  SELECT DISTINCT derivative_code AS code, trans_date, coalesce(settlement_price, close_price) AS price FROM derivative_trades
  WHERE coalesce(settlement_price, close_price) > 0),
front AS (
  SELECT underlying_asset, trans_date, code FROM contracts JOIN (SELECT DISTINCT trans_date FROM derivative_trades) ON trans_date BETWEEN f AND l
  QUALIFY row_number() OVER (PARTITION BY underlying_asset, trans_date ORDER BY l, code) = 1),
series AS (
  SELECT *, lag(code) OVER w AS old_code, lag(trans_date) OVER w AS old_day, lag(price) OVER w AS old_price
  FROM front JOIN prices USING (code, trans_date) WINDOW w AS (PARTITION BY underlying_asset ORDER BY trans_date)),
rolls AS (
  SELECT s.*, coalesce(s.code <> old_code, false) AS rolled,
         CASE WHEN s.code <> old_code THEN coalesce(CAST(p.price AS DOUBLE) / CAST(old_price AS DOUBLE), 1) ELSE 1 END AS ratio
  FROM series s LEFT JOIN prices p ON p.code = s.code AND p.trans_date = old_day)
SELECT underlying_asset, trans_date, code AS front_code, price, rolled,
       CAST(price AS DOUBLE) * coalesce((SELECT product(ratio) FROM rolls n WHERE n.underlying_asset = r.underlying_asset AND n.trans_date > r.trans_date), 1) AS adjusted_price
FROM rolls r
