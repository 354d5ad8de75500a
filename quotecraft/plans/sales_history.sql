-- Sales lines of the RFQ parts ordered on or after 2021-12-01, valued by their last release.
WITH keys AS (
  SELECT DISTINCT upper(rtrim(part_number)) AS part_number FROM rfq_lines
  WHERE part_number IS NOT NULL AND rtrim(part_number) <> ''),
h AS (SELECT upper(rtrim(so_number)) AS so_number, upper(rtrim(customer_number)) AS customer_number,
             customer_name, order_date FROM so_headers),
l AS (SELECT upper(rtrim(so_number)) AS so_number, upper(rtrim(line_number)) AS line_number,
             upper(rtrim(part_number)) AS part_number, upper(rtrim(revision)) AS revision,
             upper(rtrim(item_status)) AS item_status, quantity FROM so_lines),
r AS (SELECT DISTINCT upper(rtrim(so_number)) AS so_number, upper(rtrim(line_number)) AS line_number,
             upper(rtrim(release_number)) AS release_number, net_price FROM so_releases),
last AS (SELECT so_number, line_number, net_price AS total_value FROM (
           SELECT *, row_number() OVER (PARTITION BY so_number, line_number
                                        ORDER BY release_number DESC) AS rn FROM r) WHERE rn = 1)
SELECT l.so_number, l.line_number, h.customer_number, h.customer_name, l.part_number, l.revision,
       l.item_status, l.quantity AS ordered_qty,
       CASE WHEN l.quantity = 0 THEN 0.0
            ELSE CAST(last.total_value AS DOUBLE) / CAST(l.quantity AS DOUBLE) END AS unit_price,
       last.total_value, h.order_date
FROM l JOIN keys USING (part_number) JOIN h USING (so_number)
JOIN last USING (so_number, line_number)
WHERE h.order_date >= TIMESTAMP '2021-12-01 00:00:00'
