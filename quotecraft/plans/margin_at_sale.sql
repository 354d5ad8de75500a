-- Every valued sales line with its part's latest closed, costed job released by the order date.
WITH h AS (SELECT upper(rtrim(so_number)) AS so_number, order_date FROM so_headers),
l AS (SELECT upper(rtrim(so_number)) AS so_number, upper(rtrim(line_number)) AS line_number,
             upper(rtrim(part_number)) AS part_number, quantity FROM so_lines),
last AS (SELECT upper(rtrim(so_number)) AS so_number, upper(rtrim(line_number)) AS line_number, net_price AS total_value
         FROM so_releases
         QUALIFY row_number() OVER (PARTITION BY upper(rtrim(so_number)), upper(rtrim(line_number))
                                    ORDER BY upper(rtrim(release_number)) DESC) = 1),
sold AS (SELECT l.so_number, l.line_number, l.part_number, h.order_date,
                CASE WHEN l.quantity = 0 THEN 0.0
                     ELSE CAST(last.total_value AS DOUBLE) / CAST(l.quantity AS DOUBLE) END AS unit_price
         FROM l JOIN h USING (so_number) JOIN last USING (so_number, line_number)),
c AS (SELECT upper(rtrim(job_number)) AS job_number,
             labor + material + overhead + setup + subcontract + other_cost AS total FROM job_costs),
costed AS (SELECT upper(rtrim(j.part_number)) AS part_number, j.release_date, c.job_number,
                  CAST(c.total AS DOUBLE) / CAST(j.quantity AS DOUBLE) AS unit_cost
           FROM jobs j JOIN c ON c.job_number = upper(rtrim(j.job_number))
           WHERE upper(rtrim(j.status)) = 'CLOSED' AND j.release_date IS NOT NULL AND j.quantity <> 0 AND c.total IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY upper(rtrim(j.part_number)), j.release_date ORDER BY c.job_number DESC) = 1)
SELECT s.so_number, s.line_number, s.part_number, s.order_date, s.unit_price, c.job_number, c.release_date, c.unit_cost,
       CASE WHEN c.job_number IS NOT NULL THEN CASE WHEN s.unit_price > 0 THEN 1 - c.unit_cost / s.unit_price ELSE 0.0 END END AS margin
FROM sold s ASOF LEFT JOIN costed c ON s.part_number = c.part_number AND s.order_date >= c.release_date
