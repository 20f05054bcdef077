-- Latest load's version of each security day.
SELECT code, date, time, close, adClose, fk_date FROM (
  SELECT *, row_number() OVER (PARTITION BY code, date
            ORDER BY fk_date DESC, time DESC NULLS LAST, adClose DESC NULLS LAST, close DESC NULLS LAST) AS rn
  FROM price_feed) WHERE rn = 1
