-- Next-day limits of idle UPCOM securities from their own quotes on 2024-12-19.
WITH board AS (SELECT DISTINCT * FROM closing_board),
rows AS (
  SELECT b.*, CASE WHEN floor_code = '10' THEN 10 ELSE 1 END AS unit,
         CASE WHEN floor_code = '03' THEN CASE WHEN average_price = 0 THEN basic_price ELSE average_price END
              ELSE CASE WHEN close_price = 0 THEN basic_price ELSE close_price END END AS p,
         (SELECT sum(coalesce(matched_volume, 0) + coalesce(put_through_volume, 0)) FROM board h
          WHERE h.code = b.code AND h.trade_date BETWEEN DATE '2024-11-14' AND DATE '2024-12-18') AS recent
  FROM board b WHERE trade_date = DATE '2024-12-19' AND exchange_code = 'UPCOM' AND matched_volume = 0 AND put_through_volume = 0
    AND coalesce(next_day_yield, 0) = 0),
priced AS (
  SELECT *, CASE WHEN floor_code = '03' THEN round(round(p, 0) / 100) * 100 ELSE round(p, 0) END AS b,
         CASE WHEN first_listing_date = DATE '2024-12-20' THEN 'NWE' WHEN recent < 100 THEN 'SNE' END AS trade_status FROM rows),
final AS (SELECT *, round(b / 100) * 100 AS basic, ceiling_price * unit AS up, floor_price * unit AS down FROM priced WHERE b <> 0 AND trade_status IS NOT NULL)
SELECT code, trade_status, CAST(basic AS DECIMAL(20,4)) AS basic_price,
       CAST(CASE WHEN up = basic THEN up + 100 ELSE up END AS DECIMAL(20,4)) AS ceiling_price,
       CAST(CASE WHEN down = b AND b >= 200 THEN down - 100 ELSE down END AS DECIMAL(20,4)) AS floor_price
FROM final
