-- Order lines with no release.
WITH l AS (SELECT upper(rtrim(so_number)) AS so_number, upper(rtrim(line_number)) AS line_number,
                  upper(rtrim(part_number)) AS part_number, quantity, price FROM so_lines),
r AS (SELECT DISTINCT upper(rtrim(so_number)) AS so_number, upper(rtrim(line_number)) AS line_number
      FROM so_releases),
h AS (SELECT upper(rtrim(so_number)) AS so_number, order_date FROM so_headers)
SELECT l.so_number, l.line_number, l.part_number, l.quantity, l.price, h.order_date
FROM l LEFT JOIN h USING (so_number)
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.so_number = l.so_number AND r.line_number = l.line_number)
