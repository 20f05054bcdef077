-- Distinct (security, ex-date) of priced, non-void actions going ex on 2024-12-20.
WITH a AS (SELECT DISTINCT ON (action_id) * FROM corporate_actions ORDER BY action_id)
SELECT DISTINCT s.sec_code, a.rights_date
FROM a JOIN securities s ON s.sec_id = a.sec_id
WHERE a.rights_type IN ('DIVIDEND', 'STOCKDIV', 'KINDDIV', 'ISSUE')
  AND (a.status IS NULL OR a.status NOT IN ('CANCEL', 'DELAY'))
  AND a.rights_date = DATE '2024-12-20'
