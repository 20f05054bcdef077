-- The latest price_feed batch typed for staging: lower-case names, numbers rounded half up to two places
-- from the digits the feed carried, distinct typed rows.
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
FROM price_feed
WHERE fk_date = (SELECT max(fk_date) FROM price_feed)
