-- Last trade date and matched plus block volume over the 25 working days 2024-11-14 .. 2024-12-18.
WITH b AS (
  SELECT DISTINCT sec_code, exchange_code, trans_date, volume, put_through_volume
  FROM daily_bars WHERE trans_date BETWEEN DATE '2024-11-14' AND DATE '2024-12-18')
SELECT sec_code, exchange_code, max(trans_date) AS last_trade_date,
       CAST(sum(coalesce(volume, 0) + coalesce(put_through_volume, 0)) AS BIGINT) AS hist_volume
FROM b GROUP BY sec_code, exchange_code
