-- The twenty securities with the greatest matched value over unique trades.
WITH t AS (SELECT DISTINCT ON (trade_id) * FROM ticks ORDER BY trade_id),
g AS (SELECT sec_code, CAST(sum(match_price * match_volume) AS DECIMAL(38, 4)) AS traded_value, count(*) AS trades FROM t GROUP BY sec_code)
SELECT CAST(row_number() OVER (ORDER BY traded_value DESC, sec_code) AS INTEGER) AS rank, sec_code, traded_value, trades
FROM g ORDER BY traded_value DESC, sec_code LIMIT 20
