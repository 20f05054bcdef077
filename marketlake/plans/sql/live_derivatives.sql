-- Warrants and futures trading on 2024-12-20, master columns from the version in force then.
WITH v AS (SELECT DISTINCT ON (derivative_code, effective_date) *,
                  (effective_date <= DATE '2024-12-20' AND (expiry_date IS NULL OR expiry_date >= DATE '2024-12-20')) AS in_force
           FROM derivative_terms),
c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY derivative_code ORDER BY in_force DESC, effective_date DESC) AS rn FROM v) WHERE rn = 1)
SELECT derivative_code, derivative_type, underlying_asset, underlying_type, issue_price, first_trading_date, last_trading_date,
       CASE WHEN in_force THEN price_range END AS price_range, CASE WHEN in_force THEN price_unit END AS price_unit
FROM c
WHERE (derivative_type = 'CW' AND first_trading_date <= DATE '2024-12-20' AND DATE '2024-12-20' < last_trading_date)
   OR (derivative_type = 'FU' AND first_trading_date <= DATE '2024-12-20' AND DATE '2024-12-20' <= last_trading_date)
