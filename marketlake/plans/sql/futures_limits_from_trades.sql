-- Band of each futures contract on 2024-12-20 around its settlement price of the day before.
WITH settled AS (
  SELECT t.derivative_code, t.close_price,
         CASE WHEN s.symbol IS NOT NULL THEN s.price_dsp ELSE t.settlement_price END AS settlement_price
  FROM derivative_trades t LEFT JOIN settlements s ON s.symbol = t.derivative_code
  WHERE t.trans_date = DATE '2024-12-19'),
terms AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY derivative_code ORDER BY effective_date DESC) AS rn
    FROM derivative_versions WHERE derivative_type = 'FU' AND effective_date <= DATE '2024-12-20'
     AND (expiry_date IS NULL OR expiry_date >= DATE '2024-12-20'))
  WHERE rn = 1 AND DATE '2024-12-20' BETWEEN first_trading_date AND last_trading_date),
priced AS (
  SELECT t.*, CASE WHEN issue_price > 0 AND first_trading_date = DATE '2024-12-20' THEN issue_price
                   ELSE COALESCE(settlement_price, close_price) END AS b,
         CASE WHEN underlying_type = 'INDEX' THEN 10 ELSE 1 END AS unit
  FROM terms t LEFT JOIN settled s USING (derivative_code)),
bands AS (
  SELECT *, floor(CAST(b * unit AS DECIMAL(22,4)) * CAST(1 + price_range AS DECIMAL(16,10))) / unit AS up,
         ceil(CAST(b * unit AS DECIMAL(22,4)) * CAST(1 - price_range AS DECIMAL(16,10))) / unit AS down
  FROM priced WHERE b > 0)
SELECT derivative_code, DATE '2024-12-20' AS trans_date, b AS basic_price,
       CASE WHEN price_unit IS NOT NULL THEN CAST(CASE WHEN up = b THEN b + price_unit ELSE up END AS DECIMAL(20,4)) END AS ceiling_price,
       CASE WHEN price_unit IS NOT NULL THEN CAST(CASE WHEN down = b AND b > price_unit THEN b - price_unit ELSE down END AS DECIMAL(20,4)) END AS floor_price,
       CASE WHEN round_lot_status IN ('N', 'H') THEN round_lot_status END AS halt_status
FROM bands
