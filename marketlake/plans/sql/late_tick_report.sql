-- Unique trades received after their trading day, per security and day, with the longest delay in seconds.
WITH t AS (SELECT DISTINCT ON (trade_id) * FROM ticks ORDER BY trade_id)
SELECT sec_code, trading_date, count(*) AS late_trades,
       max((epoch_us(received_at) - epoch_us(trade_time)) // 1000000) AS max_delay_seconds
FROM t WHERE CAST(received_at AS DATE) > trading_date GROUP BY sec_code, trading_date
