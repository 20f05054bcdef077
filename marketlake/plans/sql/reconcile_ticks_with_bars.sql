-- Security days where unique-trade volume and bar volume differ or one side is missing.
WITH t AS (SELECT DISTINCT ON (trade_id) * FROM ticks ORDER BY trade_id),
tv AS (SELECT sec_code, trading_date AS day, CAST(sum(match_volume) AS BIGINT) AS tick_volume FROM t GROUP BY 1, 2),
bv AS (SELECT DISTINCT ON (sec_code, trans_date) sec_code, trans_date AS day, volume AS bar_volume FROM daily_bars),
j AS (SELECT coalesce(tv.sec_code, bv.sec_code) AS sec_code, coalesce(tv.day, bv.day) AS day, tick_volume, bar_volume
      FROM tv FULL OUTER JOIN bv ON tv.sec_code = bv.sec_code AND tv.day = bv.day)
SELECT sec_code, day, tick_volume, bar_volume, tick_volume - bar_volume AS diff
FROM j WHERE tick_volume IS DISTINCT FROM bar_volume
