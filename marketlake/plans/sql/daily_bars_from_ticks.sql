-- Daily OHLC, volume, trade count and VWAP (half up to 4 places) per security from unique trades.
WITH t AS (SELECT DISTINCT ON (trade_id) * FROM ticks ORDER BY trade_id),
o AS (
  SELECT *, row_number() OVER (PARTITION BY sec_code, trading_date ORDER BY trade_time, trade_id) AS rn_a,
            row_number() OVER (PARTITION BY sec_code, trading_date ORDER BY trade_time DESC, trade_id DESC) AS rn_d
  FROM t),
g AS (
  SELECT sec_code, trading_date,
         max(CASE WHEN rn_a = 1 THEN match_price END) AS open_price,
         max(match_price) AS high_price, min(match_price) AS low_price,
         max(CASE WHEN rn_d = 1 THEN match_price END) AS close_price,
         CAST(sum(match_volume) AS BIGINT) AS volume, count(*) AS trades,
         sum(CAST(round(match_price * 10000) AS HUGEINT) * match_volume) AS pv
  FROM o GROUP BY sec_code, trading_date)
SELECT sec_code, trading_date, open_price, high_price, low_price, close_price, volume, trades,
       CAST(CAST((2 * pv + volume) // (2 * volume) AS DECIMAL(38, 0)) / 10000 AS DECIMAL(20, 4)) AS vwap
FROM g
