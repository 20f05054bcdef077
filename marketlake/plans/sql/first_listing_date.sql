-- Earliest Vietnamese-locale listing date per security.
SELECT s.sec_code, min(l.effective_date) AS first_listed
FROM securities s JOIN listing_status l ON l.company_id = s.company_id
WHERE l.locale = 'VN' AND l.ipo_status_type IN ('IPO3.6', 'IPO4.5', 'IPO5.5')
GROUP BY s.sec_code
