-- Declared-rule violations of each symbol batch.
WITH b AS (SELECT DISTINCT * FROM symbol_feed)
SELECT DISTINCT fk_date, 'null_key' AS rule, code FROM b WHERE code IS NULL
UNION
SELECT DISTINCT fk_date, 'length', code FROM b WHERE length(code) > 200 OR length(floor) > 5 OR length(status) > 100
UNION
SELECT fk_date, 'duplicate_key', code FROM b WHERE code IS NOT NULL GROUP BY fk_date, code HAVING count(*) > 1
UNION
SELECT DISTINCT fk_date, 'unknown_company', code FROM b
WHERE companyId IS NOT NULL AND companyId NOT IN (SELECT company_id FROM securities WHERE company_id IS NOT NULL)
