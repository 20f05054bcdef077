-- Codes of the latest symbol batch missing from the security master, numbered in code order above the
-- current maximum id, with the smallest company id, exchange HOSTC for floor HOSE and the feed type.
WITH batch AS (SELECT * FROM symbol_feed WHERE fk_date = (SELECT max(fk_date) FROM symbol_feed) AND code IS NOT NULL),
new AS (
  SELECT code, min(companyId) AS company_id,
         arg_min(floor, (companyId IS NULL, companyId, floor)) AS floor,
         arg_min(type, (companyId IS NULL, companyId, floor, type)) AS type
  FROM batch WHERE code NOT IN (SELECT sec_code FROM securities) GROUP BY code)
SELECT (SELECT max(sec_id) FROM securities) + row_number() OVER (ORDER BY code) AS sec_id,
       code AS sec_code, company_id,
       CASE WHEN floor = 'HOSE' THEN 'HOSTC' ELSE floor END AS exchange_code,
       type AS sec_type
FROM new
