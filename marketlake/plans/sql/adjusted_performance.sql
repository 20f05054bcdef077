-- Return, volatility and worst drawdown over the latest adjusted closes of each security.
WITH latest AS (
  SELECT code, CAST(date AS DATE) AS day, adClose AS price FROM (
    SELECT *, row_number() OVER (PARTITION BY code, date
              ORDER BY fk_date DESC, time DESC NULLS LAST, adClose DESC NULLS LAST, close DESC NULLS LAST) AS rn
    FROM price_feed) WHERE rn = 1 AND adClose > 0),
steps AS (
  SELECT *, price / lag(price) OVER (PARTITION BY code ORDER BY day) - 1 AS gain,
         1 - price / max(price) OVER (PARTITION BY code ORDER BY day) AS fall
  FROM latest)
SELECT code, min(day) AS first_date, max(day) AS last_date, count(*) AS days,
       arg_max(price, day) / arg_min(price, day) - 1 AS total_return,
       stddev_samp(gain) AS volatility, max(fall) AS max_drawdown
FROM steps GROUP BY code
