-- Each action's latest non-null daily close strictly before its ex-date.
WITH a AS (SELECT DISTINCT ON (action_id) * FROM corporate_actions ORDER BY action_id),
j AS (SELECT a.action_id, s.sec_code, a.rights_date FROM a JOIN securities s ON s.sec_id = a.sec_id),
p AS (
  SELECT j.*, (SELECT max(b.trans_date) FROM daily_bars b
               WHERE b.sec_code = j.sec_code AND b.trans_date < j.rights_date AND b.close_price IS NOT NULL) AS prior_date
  FROM j)
SELECT p.action_id, p.sec_code, p.rights_date, p.prior_date, b.close_price AS prior_close
FROM p JOIN (SELECT DISTINCT sec_code, trans_date, close_price FROM daily_bars) b
  ON b.sec_code = p.sec_code AND b.trans_date = p.prior_date
