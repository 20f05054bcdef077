-- Cash dividend and summed dividend yield per security for actions going ex on 2024-12-20.
WITH a AS (SELECT DISTINCT ON (action_id) * FROM corporate_actions ORDER BY action_id),
act AS (
  SELECT * FROM a
  WHERE rights_type IN ('DIVIDEND', 'STOCKDIV', 'KINDDIV', 'ISSUE')
    AND (status IS NULL OR status NOT IN ('CANCEL', 'DELAY')) AND rights_date = DATE '2024-12-20')
SELECT s.sec_id, s.sec_code,
       CAST(coalesce(sum(CASE WHEN act.rights_type = 'DIVIDEND' THEN coalesce(act.dividend_per_share, 0) ELSE 0 END), 0) AS DECIMAL(20, 4)) AS cash_dividend,
       CAST(coalesce(sum(CASE WHEN act.rights_type <> 'ISSUE' THEN coalesce(act.dividend_yield, 0) ELSE 0 END), 0) AS DECIMAL(15, 10)) AS rights_flag
FROM securities s LEFT JOIN act ON act.sec_id = s.sec_id
GROUP BY s.sec_id, s.sec_code
