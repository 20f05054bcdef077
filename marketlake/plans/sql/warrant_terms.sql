-- Each warrant's earliest exercise ratio and the ratio in force on its first trading day.
WITH v AS (SELECT DISTINCT ON (derivative_code, effective_date) * FROM derivative_terms WHERE derivative_type = 'CW'),
r AS (SELECT *, CAST(split_part(exercise_ratio, ':', 1) AS DECIMAL(15, 10)) AS ratio FROM v),
f AS (SELECT derivative_code, max(underlying_asset) AS underlying_asset, max(first_trading_date) AS first_trading_date,
             min(effective_date) AS first_ratio_date, arg_min(ratio, effective_date) AS r0
      FROM r GROUP BY derivative_code),
r1 AS (SELECT f.derivative_code, arg_max(r.ratio, r.effective_date) AS r1
       FROM f JOIN r ON r.derivative_code = f.derivative_code
       WHERE r.effective_date <= f.first_trading_date AND (r.expiry_date IS NULL OR r.expiry_date >= f.first_trading_date)
       GROUP BY f.derivative_code)
SELECT f.derivative_code, f.underlying_asset, f.first_trading_date, f.first_ratio_date, f.r0, r1.r1
FROM f LEFT JOIN r1 USING (derivative_code)
