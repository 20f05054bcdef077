-- Security days whose adjusted close changed between consecutive loads carrying them.
WITH b AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY code, date, fk_date
              ORDER BY time DESC NULLS LAST, adClose DESC NULLS LAST, close DESC NULLS LAST) AS rn
    FROM price_feed) WHERE rn = 1),
l AS (
  SELECT code, date, fk_date, adClose, lag(fk_date) OVER w AS old_fk_date, lag(adClose) OVER w AS old_ad_close
  FROM b WINDOW w AS (PARTITION BY code, date ORDER BY fk_date))
SELECT code, date, old_fk_date, fk_date AS new_fk_date, old_ad_close, adClose AS new_ad_close
FROM l WHERE old_fk_date IS NOT NULL AND old_ad_close IS DISTINCT FROM adClose
