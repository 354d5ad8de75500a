-- Part summary for every item-master part; RFQ fields from all RFQ lines.
WITH keys AS (
  SELECT DISTINCT upper(rtrim(part_number)) AS part_number FROM item_master),
r AS (
  SELECT rfq_row, NULLIF(upper(rtrim(part_number)), '') AS part_number,
         NULLIF(upper(rtrim(revision)), '') AS revision, trim(quantity) AS qty FROM rfq_lines),
firstrow AS (SELECT part_number, qty FROM (
  SELECT *, row_number() OVER (PARTITION BY part_number ORDER BY rfq_row) AS rn
  FROM r WHERE part_number IS NOT NULL) WHERE rn = 1),
firstrev AS (SELECT part_number, revision FROM (
  SELECT *, row_number() OVER (PARTITION BY part_number ORDER BY rfq_row) AS rn
  FROM r WHERE part_number IS NOT NULL AND revision IS NOT NULL) WHERE rn = 1),
firsts AS (
  SELECT f.part_number, coalesce(v.revision, '05') AS current_revision,
         CAST(CASE WHEN regexp_full_match(f.qty, '-?[0-9]+(\.[0-9]+)?')
                   THEN trunc(CAST(f.qty AS DECIMAL(38,6))) ELSE 0 END AS BIGINT) AS rfq_qty
  FROM firstrow f LEFT JOIN firstrev v USING (part_number)),
j AS (
  SELECT upper(rtrim(job_number)) AS job_number, upper(rtrim(part_number)) AS part_number,
         upper(rtrim(revision)) AS revision, quantity, upper(rtrim(status)) AS status, release_date
  FROM jobs),
c AS (SELECT upper(rtrim(job_number)) AS job_number,
             labor + material + overhead + setup + subcontract + other_cost AS total FROM job_costs),
mh AS (
  SELECT j.*, CASE WHEN j.quantity <> 0 THEN CAST(c.total AS DOUBLE) / CAST(j.quantity AS DOUBLE) END AS unit_cost
  FROM j JOIN keys USING (part_number) LEFT JOIN c USING (job_number)
  WHERE j.status IN ('CLOSED', 'RELEASED') AND j.release_date >= TIMESTAMP '2021-12-01 00:00:00'),
builds AS (
  SELECT part_number, CAST(sum(n) AS BIGINT) AS total_builds,
         map_from_entries(list((revision, n) ORDER BY revision) FILTER (WHERE revision IS NOT NULL)) AS builds_by_revision
  FROM (SELECT part_number, revision, CAST(count(*) AS BIGINT) AS n FROM mh GROUP BY ALL) GROUP BY part_number),
h AS (SELECT upper(rtrim(so_number)) AS so_number, order_date FROM so_headers),
l AS (SELECT upper(rtrim(so_number)) AS so_number, upper(rtrim(line_number)) AS line_number,
             upper(rtrim(part_number)) AS part_number, quantity FROM so_lines),
rel AS (SELECT DISTINCT upper(rtrim(so_number)) AS so_number, upper(rtrim(line_number)) AS line_number,
             upper(rtrim(release_number)) AS release_number, net_price FROM so_releases),
last AS (SELECT so_number, line_number, net_price AS total_value FROM (
           SELECT *, row_number() OVER (PARTITION BY so_number, line_number
                                        ORDER BY release_number DESC) AS rn FROM rel) WHERE rn = 1),
sh AS (
  SELECT l.so_number, l.line_number, l.part_number, l.quantity AS ordered_qty, last.total_value, h.order_date
  FROM l JOIN keys USING (part_number) JOIN h USING (so_number) JOIN last USING (so_number, line_number)
  WHERE h.order_date >= TIMESTAMP '2021-12-01 00:00:00'),
top5 AS (
  SELECT *, CASE WHEN qty > 0 THEN round(coalesce(CAST(total_value AS DOUBLE), 0.0) / qty, 2) ELSE 0.0 END AS unit_price
  FROM (SELECT part_number, so_number, CAST(order_date AS DATE) AS order_date, total_value,
               coalesce(CAST(trunc(ordered_qty) AS BIGINT), 0) AS qty,
               row_number() OVER (PARTITION BY part_number
                                  ORDER BY order_date DESC, so_number DESC, line_number DESC) AS rk
        FROM sh) WHERE rk <= 5),
recent AS (
  SELECT part_number,
         list({'order_date': order_date, 'qty': qty, 'so_number': so_number, 'unit_price': unit_price} ORDER BY rk) AS recent_sales_orders,
         arg_min(qty, rk) FILTER (WHERE unit_price > 0) AS recent_so_qty,
         arg_min(order_date, rk) FILTER (WHERE unit_price > 0) AS recent_so_date,
         arg_min(unit_price, rk) FILTER (WHERE unit_price > 0) AS recent_unit_price
  FROM top5 GROUP BY part_number),
counts AS (SELECT part_number, CAST(count(*) AS BIGINT) AS sales_line_count FROM sh GROUP BY part_number),
years AS (SELECT part_number, y AS year FROM keys, range(2021, 2027) t(y)),
yearly AS (
  SELECT years.part_number, CAST(years.year AS INTEGER) AS year,
         coalesce(CAST(sum(sh.total_value) AS DOUBLE), 0.0) AS revenue
  FROM years LEFT JOIN sh ON sh.part_number = years.part_number AND year(sh.order_date) = years.year
  GROUP BY ALL),
annual AS (
  SELECT part_number, map_from_entries(list((year, revenue) ORDER BY year)) AS annual_revenue,
         sum(revenue) / 6.0 AS avg_annual_revenue
  FROM yearly GROUP BY part_number),
q AS (SELECT j.job_number, j.part_number, j.revision, j.release_date,
             CAST(c.total AS DOUBLE) / CAST(j.quantity AS DOUBLE) AS unit_cost
      FROM j JOIN c USING (job_number) JOIN keys USING (part_number)
      WHERE j.status = 'CLOSED' AND j.quantity <> 0
        AND j.release_date > TIMESTAMP '2021-12-01 00:00:00'),
recentjobs AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY part_number
                               ORDER BY release_date DESC, job_number DESC) AS rn FROM q) WHERE rn <= 10),
ranked AS (SELECT *, row_number() OVER (PARTITION BY part_number
                                        ORDER BY unit_cost ASC NULLS FIRST, job_number ASC) AS cost_rank
           FROM recentjobs),
avgs AS (SELECT part_number, revision, avg(unit_cost) AS average_cost
         FROM ranked WHERE cost_rank BETWEEN 2 AND 9 GROUP BY part_number, revision),
items AS (SELECT upper(rtrim(part_number)) AS part_number, upper(rtrim(revision)) AS revision,
                 lower(trim(facility)) AS facility, CAST(standard_cost AS DOUBLE) AS standard_cost
          FROM item_master),
costrows AS (SELECT i.*, a.average_cost FROM items i JOIN keys USING (part_number)
             LEFT JOIN avgs a USING (part_number, revision)),
costs AS (
  SELECT part_number, coalesce(avg(average_cost), 0.0) AS avg_cost,
         coalesce(arg_min(standard_cost, (revision, facility)) FILTER (WHERE standard_cost IS NOT NULL), 0.0) AS standard_cost
  FROM costrows GROUP BY part_number),
facts AS (
  SELECT k.part_number, coalesce(f.current_revision, '05') AS current_revision,
         coalesce(b.total_builds, 0) AS total_builds,
         coalesce(b.builds_by_revision, MAP {}) AS builds_by_revision,
         coalesce(re.recent_sales_orders, []) AS recent_sales_orders,
         a.annual_revenue, a.avg_annual_revenue, coalesce(f.rfq_qty, 0) AS rfq_qty,
         coalesce(re.recent_so_qty, 0) AS recent_so_qty, re.recent_so_date,
         coalesce(re.recent_unit_price, 0.0) AS recent_unit_price,
         coalesce(co.avg_cost, 0.0) AS avg_cost, coalesce(co.standard_cost, 0.0) AS standard_cost,
         coalesce(f.rfq_qty, 0) * coalesce(re.recent_unit_price, 0.0) AS potential_revenue,
         CASE WHEN coalesce(re.recent_unit_price, 0.0) > 0
              THEN 1 - coalesce(co.avg_cost, 0.0) / re.recent_unit_price ELSE 0.0 END AS estimated_margin,
         coalesce(cn.sales_line_count, 0) AS sales_line_count
  FROM keys k LEFT JOIN firsts f USING (part_number) LEFT JOIN builds b USING (part_number)
  LEFT JOIN recent re USING (part_number) LEFT JOIN annual a USING (part_number)
  LEFT JOIN costs co USING (part_number) LEFT JOIN counts cn USING (part_number))
SELECT part_number, current_revision, total_builds, builds_by_revision, recent_sales_orders,
       annual_revenue, round(avg_annual_revenue, 2) AS avg_annual_revenue, rfq_qty, recent_so_qty,
       recent_so_date, round(recent_unit_price, 2) AS recent_unit_price, round(avg_cost, 2) AS avg_cost,
       round(standard_cost, 2) AS standard_cost, round(potential_revenue, 2) AS potential_revenue,
       round(estimated_margin, 2) AS estimated_margin,
       CASE WHEN potential_revenue < 1000 THEN 'Low' WHEN potential_revenue < 10000 THEN 'Medium' WHEN potential_revenue < 50000 THEN 'High' ELSE 'Very High' END AS risk_by_potential,
       CASE WHEN avg_annual_revenue < 10000 THEN 'Low' WHEN avg_annual_revenue < 50000 THEN 'Medium' WHEN avg_annual_revenue < 250000 THEN 'High' ELSE 'Very High' END AS risk_by_avg_annual, sales_line_count
FROM facts
