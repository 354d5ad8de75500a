-- Every distinct release of the RFQ parts' order lines, net price read as a unit price.
WITH keys AS (
  SELECT DISTINCT upper(rtrim(part_number)) AS part_number FROM rfq_lines
  WHERE part_number IS NOT NULL AND rtrim(part_number) <> ''),
h AS (SELECT upper(rtrim(so_number)) AS so_number, upper(rtrim(customer_number)) AS customer_number,
             customer_name, order_date FROM so_headers),
l AS (SELECT upper(rtrim(so_number)) AS so_number, upper(rtrim(line_number)) AS line_number,
             upper(rtrim(part_number)) AS part_number, upper(rtrim(item_status)) AS item_status,
             quantity FROM so_lines),
r AS (SELECT DISTINCT upper(rtrim(so_number)) AS so_number, upper(rtrim(line_number)) AS line_number,
             upper(rtrim(release_number)) AS release_number, net_price FROM so_releases)
SELECT l.so_number, l.line_number, r.release_number, h.customer_number, h.customer_name,
       l.part_number, l.item_status, l.quantity AS ordered_qty, r.net_price AS unit_price,
       CAST(CAST(l.quantity AS DECIMAL(38,10)) * r.net_price AS DECIMAL(35,10)) AS total_value, h.order_date
FROM l JOIN keys USING (part_number) JOIN h USING (so_number) JOIN r USING (so_number, line_number)
