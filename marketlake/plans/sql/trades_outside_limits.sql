-- Trades beyond the limits of the latest load's row of their day; copies of a trade count once.
WITH limits AS (
  SELECT code, CAST(date AS DATE) AS day, CAST(ceilingPrice AS DECIMAL(20,4)) AS c, CAST(floorPrice AS DECIMAL(20,4)) AS f FROM (
    SELECT *, row_number() OVER (PARTITION BY code, date
              ORDER BY fk_date DESC, time DESC NULLS LAST, adClose DESC NULLS LAST, close DESC NULLS LAST,
                       ceilingPrice DESC, floorPrice DESC) AS rn
    FROM price_feed) WHERE rn = 1),
trades AS (SELECT DISTINCT trade_id, sec_code, trading_date, match_price, match_volume FROM ticks)
SELECT sec_code, trading_date, c AS ceiling_price, f AS floor_price,
       count(*) FILTER (match_price > c) AS trades_above, count(*) FILTER (match_price < f) AS trades_below,
       CAST(sum(match_volume) AS BIGINT) AS outside_volume
FROM trades JOIN limits ON code = sec_code AND day = trading_date
WHERE match_price > c OR match_price < f
GROUP BY ALL
