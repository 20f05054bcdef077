-- Rising and falling securities, limit closes, new extremes and traded value per day and floor.
WITH latest AS (
  SELECT * FROM price_feed
  QUALIFY row_number() OVER (PARTITION BY code, date ORDER BY fk_date DESC, time DESC, adClose DESC, close DESC, basicPrice DESC,
                             ceilingPrice DESC, floorPrice DESC, nmVolume DESC, nmValue DESC, ptValue DESC, floor DESC) = 1),
seen AS (
  SELECT l.*, (SELECT max(adClose) FROM latest e WHERE e.code = l.code AND e.date < l.date) AS high_before,
              (SELECT min(adClose) FROM latest e WHERE e.code = l.code AND e.date < l.date) AS low_before
  FROM latest l)
SELECT CAST(date AS DATE) AS trade_date, floor AS trading_floor, count(*) AS traded,
       count(*) FILTER (close > basicPrice) AS advances, count(*) FILTER (close < basicPrice) AS declines,
       count(*) FILTER (close = basicPrice) AS unchanged, count(*) FILTER (close >= ceilingPrice) AS at_ceiling,
       count(*) FILTER (close <= floorPrice) AS at_floor, count(*) FILTER (adClose > high_before) AS new_highs,
       count(*) FILTER (adClose < low_before) AS new_lows, sum(nmValue + ptValue) AS traded_value
FROM seen WHERE nmVolume > 0 GROUP BY 1, 2
