-- Listing-status records in force on 2024-12-20, both ends inclusive.
SELECT * FROM listing_status
WHERE effective_date <= DATE '2024-12-20' AND (expiration_date IS NULL OR expiration_date >= DATE '2024-12-20')
