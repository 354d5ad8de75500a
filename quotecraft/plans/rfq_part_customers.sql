-- Customers of each RFQ part in the sales window, with lines, value and latest order.
WITH keys AS (
  SELECT DISTINCT upper(rtrim(part_number)) AS part_number FROM rfq_lines
  WHERE part_number IS NOT NULL AND rtrim(part_number) <> ''),
h AS (SELECT upper(rtrim(so_number)) AS so_number, upper(rtrim(customer_number)) AS customer_number,
             customer_name, order_date FROM so_headers),
l AS (SELECT upper(rtrim(so_number)) AS so_number, upper(rtrim(line_number)) AS line_number,
             upper(rtrim(part_number)) AS part_number FROM so_lines),
r AS (SELECT DISTINCT upper(rtrim(so_number)) AS so_number, upper(rtrim(line_number)) AS line_number,
             upper(rtrim(release_number)) AS release_number, net_price FROM so_releases),
last AS (SELECT so_number, line_number, net_price AS total_value FROM (
           SELECT *, row_number() OVER (PARTITION BY so_number, line_number
                                        ORDER BY release_number DESC) AS rn FROM r) WHERE rn = 1),
sh AS (SELECT l.part_number, h.customer_number, h.customer_name, h.order_date, l.so_number,
              last.total_value
       FROM l JOIN keys USING (part_number) JOIN h USING (so_number) JOIN last USING (so_number, line_number)
       WHERE h.order_date >= TIMESTAMP '2021-12-01 00:00:00')
SELECT part_number, customer_number,
       arg_max(customer_name, (order_date, so_number, customer_name)) FILTER (WHERE customer_name IS NOT NULL) AS customer_name,
       CAST(count(*) AS BIGINT) AS line_count, sum(total_value) AS total_value,
       max(order_date) AS last_order_date
FROM sh GROUP BY part_number, customer_number
