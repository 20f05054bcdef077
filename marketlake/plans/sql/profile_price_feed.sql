-- Count, mean, sample deviation, min, interpolated quartiles and max of every numeric price-feed column.
WITH u AS (
  UNPIVOT (SELECT basicPrice, ceilingPrice, floorPrice, open, high, low, close, average, adOpen, adHigh, adLow, adClose,
                  adAverage, nmVolume, nmValue, ptVolume, ptValue, change, adChange, pctChange FROM price_feed)
  ON COLUMNS(*) INTO NAME column_name VALUE v)
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM u GROUP BY column_name
