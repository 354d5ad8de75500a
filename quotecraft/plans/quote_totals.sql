-- One line per quote: parts built or sold before, parts without a price, potential revenue.
WITH r AS (
  SELECT rfq_row, quote_number, NULLIF(upper(rtrim(part_number)), '') AS part_number,
         trim(quantity) AS qty FROM rfq_lines),
qk AS (SELECT quote_number, part_number, qty FROM (
  SELECT *, row_number() OVER (PARTITION BY quote_number, part_number ORDER BY rfq_row) AS rn
  FROM r WHERE part_number IS NOT NULL) WHERE rn = 1),
qkeys AS (SELECT quote_number, part_number,
                 CAST(CASE WHEN regexp_full_match(qty, '-?[0-9]+(\.[0-9]+)?')
                           THEN trunc(CAST(qty AS DECIMAL(38,6))) ELSE 0 END AS BIGINT) AS rfq_qty
          FROM qk),
mh AS (SELECT upper(rtrim(part_number)) AS part_number, CAST(count(*) AS BIGINT) AS builds FROM jobs
       WHERE upper(rtrim(status)) IN ('CLOSED', 'RELEASED')
         AND release_date >= TIMESTAMP '2021-12-01 00:00:00' GROUP BY 1),
h AS (SELECT upper(rtrim(so_number)) AS so_number, order_date FROM so_headers),
l AS (SELECT upper(rtrim(so_number)) AS so_number, upper(rtrim(line_number)) AS line_number,
             upper(rtrim(part_number)) AS part_number, quantity FROM so_lines),
rel AS (SELECT DISTINCT upper(rtrim(so_number)) AS so_number, upper(rtrim(line_number)) AS line_number,
             upper(rtrim(release_number)) AS release_number, net_price FROM so_releases),
last AS (SELECT so_number, line_number, net_price AS total_value FROM (
           SELECT *, row_number() OVER (PARTITION BY so_number, line_number
                                        ORDER BY release_number DESC) AS rn FROM rel) WHERE rn = 1),
sh AS (SELECT l.so_number, l.line_number, l.part_number, l.quantity, last.total_value, h.order_date
       FROM l JOIN h USING (so_number) JOIN last USING (so_number, line_number)
       WHERE h.order_date >= TIMESTAMP '2021-12-01 00:00:00'),
top5 AS (
  SELECT *, CASE WHEN qty > 0 THEN round(coalesce(CAST(total_value AS DOUBLE), 0.0) / qty, 2) ELSE 0.0 END AS unit_price
  FROM (SELECT part_number, coalesce(CAST(trunc(quantity) AS BIGINT), 0) AS qty, total_value,
               row_number() OVER (PARTITION BY part_number
                                  ORDER BY order_date DESC, so_number DESC, line_number DESC) AS rk
        FROM sh) WHERE rk <= 5),
price AS (SELECT part_number, arg_min(unit_price, rk) FILTER (WHERE unit_price > 0) AS price
          FROM top5 GROUP BY part_number),
cnt AS (SELECT part_number, count(*) AS n FROM sh GROUP BY part_number),
per AS (SELECT q.quote_number, q.part_number, q.rfq_qty, coalesce(mh.builds, 0) AS builds,
               coalesce(cnt.n, 0) AS lines, coalesce(price.price, 0.0) AS price
        FROM qkeys q LEFT JOIN mh USING (part_number) LEFT JOIN cnt USING (part_number)
        LEFT JOIN price USING (part_number)),
quotes AS (SELECT DISTINCT quote_number FROM rfq_lines)
SELECT quotes.quote_number, CAST(count(per.part_number) AS BIGINT) AS part_count,
       CAST(count(*) FILTER (WHERE per.builds > 0) AS BIGINT) AS built_parts,
       CAST(count(*) FILTER (WHERE per.lines > 0) AS BIGINT) AS sold_parts,
       CAST(count(*) FILTER (WHERE per.price = 0) AS BIGINT) AS unpriced_parts,
       round(coalesce(sum(per.rfq_qty * per.price), 0.0), 2) AS potential_revenue
FROM quotes LEFT JOIN per USING (quote_number) GROUP BY quotes.quote_number
