-- Daily bars upserted with the latest feed version of each security day: matched bars take the feed's
-- prices and volume, new days are inserted, other bars stay.
WITH src AS (
  SELECT code AS sec_code, CAST(date AS DATE) AS trans_date, close, adClose, nmVolume FROM (
    SELECT *, row_number() OVER (PARTITION BY code, date
              ORDER BY fk_date DESC, time DESC NULLS LAST, adClose DESC NULLS LAST, close DESC NULLS LAST) AS rn
    FROM price_feed) WHERE rn = 1),
bars AS (SELECT DISTINCT sec_code, trans_date, close_price, ad_close_price, volume FROM daily_bars)
SELECT coalesce(b.sec_code, s.sec_code) AS sec_code,
       coalesce(b.trans_date, s.trans_date) AS trans_date,
       CASE WHEN s.sec_code IS NOT NULL THEN CAST(CAST(s.close AS VARCHAR) AS DECIMAL(20, 4)) ELSE b.close_price END AS close_price,
       CASE WHEN s.sec_code IS NOT NULL THEN CAST(CAST(s.adClose AS VARCHAR) AS DECIMAL(20, 4)) ELSE b.ad_close_price END AS ad_close_price,
       CASE WHEN s.sec_code IS NOT NULL THEN CAST(trunc(s.nmVolume) AS BIGINT) ELSE b.volume END AS volume,
       CASE WHEN b.sec_code IS NULL THEN 'feed' WHEN s.sec_code IS NULL THEN 'bars' ELSE 'both' END AS origin
FROM bars b FULL OUTER JOIN src s ON b.sec_code = s.sec_code AND b.trans_date = s.trans_date
