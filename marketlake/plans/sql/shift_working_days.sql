-- Working day before and after each distinct corporate-action date; working days are Monday to Friday
-- except 2024-09-02 and 2024-09-03.
WITH wd AS (
  SELECT CAST(d AS DATE) AS d
  FROM generate_series(TIMESTAMP '1990-01-01', TIMESTAMP '2100-12-31', INTERVAL 1 DAY) t(d)
  WHERE isodow(d) <= 5 AND CAST(d AS DATE) NOT IN (DATE '2024-09-02', DATE '2024-09-03')),
r AS (SELECT DISTINCT rights_date FROM corporate_actions WHERE rights_date IS NOT NULL)
SELECT r.rights_date,
       (SELECT max(d) FROM wd WHERE wd.d < r.rights_date) AS prev_working_day,
       (SELECT min(d) FROM wd WHERE wd.d > r.rights_date) AS next_working_day
FROM r
