-- Every price_feed batch in the daily price fact: distinct rows per load date, numbers rounded half up to two
-- places, the thirteen prices, change and adChange scaled from thousands to dong, volumes and values copied.
WITH staged AS (
  SELECT DISTINCT code, CAST(date AS DATE) AS date, time, floor, type,
         CAST(CAST(basicPrice AS VARCHAR) AS DECIMAL(20, 2)) AS basicprice,
         CAST(CAST(ceilingPrice AS VARCHAR) AS DECIMAL(20, 2)) AS ceilingprice,
         CAST(CAST(floorPrice AS VARCHAR) AS DECIMAL(20, 2)) AS floorprice,
         CAST(CAST(open AS VARCHAR) AS DECIMAL(20, 2)) AS open,
         CAST(CAST(high AS VARCHAR) AS DECIMAL(20, 2)) AS high,
         CAST(CAST(low AS VARCHAR) AS DECIMAL(20, 2)) AS low,
         CAST(CAST(close AS VARCHAR) AS DECIMAL(20, 2)) AS close,
         CAST(CAST(average AS VARCHAR) AS DECIMAL(20, 2)) AS average,
         CAST(CAST(adOpen AS VARCHAR) AS DECIMAL(20, 2)) AS adopen,
         CAST(CAST(adHigh AS VARCHAR) AS DECIMAL(20, 2)) AS adhigh,
         CAST(CAST(adLow AS VARCHAR) AS DECIMAL(20, 2)) AS adlow,
         CAST(CAST(adClose AS VARCHAR) AS DECIMAL(20, 2)) AS adclose,
         CAST(CAST(adAverage AS VARCHAR) AS DECIMAL(20, 2)) AS adaverage,
         CAST(CAST(nmVolume AS VARCHAR) AS DECIMAL(20, 2)) AS nmvolume,
         CAST(CAST(nmValue AS VARCHAR) AS DECIMAL(20, 2)) AS nmvalue,
         CAST(CAST(ptVolume AS VARCHAR) AS DECIMAL(20, 2)) AS ptvolume,
         CAST(CAST(ptValue AS VARCHAR) AS DECIMAL(20, 2)) AS ptvalue,
         CAST(CAST(change AS VARCHAR) AS DECIMAL(20, 2)) AS change,
         CAST(CAST(adChange AS VARCHAR) AS DECIMAL(20, 2)) AS adchange,
         CAST(CAST(pctChange AS VARCHAR) AS DECIMAL(20, 2)) AS pctchange,
         CAST(fk_date AS VARCHAR) AS fk_date
  FROM price_feed)
SELECT code AS symbol, date AS txdate, time AS updated_time, floor AS trading_floor, type AS security_type,
       CAST(basicprice * 1000 AS DECIMAL(20, 2)) AS basic_price,
       CAST(ceilingprice * 1000 AS DECIMAL(20, 2)) AS ceiling_price,
       CAST(floorprice * 1000 AS DECIMAL(20, 2)) AS floor_price,
       CAST(open * 1000 AS DECIMAL(20, 2)) AS open_price,
       CAST(high * 1000 AS DECIMAL(20, 2)) AS high_price,
       CAST(low * 1000 AS DECIMAL(20, 2)) AS low_price,
       CAST(close * 1000 AS DECIMAL(20, 2)) AS close_price,
       CAST(average * 1000 AS DECIMAL(20, 2)) AS average_price,
       CAST(adopen * 1000 AS DECIMAL(20, 2)) AS open_price_adjusted,
       CAST(adhigh * 1000 AS DECIMAL(20, 2)) AS high_price_adjusted,
       CAST(adlow * 1000 AS DECIMAL(20, 2)) AS low_price_adjusted,
       CAST(adclose * 1000 AS DECIMAL(20, 2)) AS close_price_adjusted,
       CAST(adaverage * 1000 AS DECIMAL(20, 2)) AS average_price_adjusted,
       nmvolume AS normal_match_volume,
       nmvalue AS normal_match_value,
       ptvolume AS put_through_volume,
       ptvalue AS put_through_value,
       CAST(change * 1000 AS DECIMAL(20, 2)) AS change,
       CAST(adchange * 1000 AS DECIMAL(20, 2)) AS ad_change,
       pctchange AS pct_change,
       fk_date
FROM staged
