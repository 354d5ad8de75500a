-- Duplicate keys (rows not all identical) and orphan keys across the conformed extracts.
WITH i AS (SELECT upper(rtrim(part_number)) AS part_number, upper(rtrim(revision)) AS revision,
                  lower(trim(facility)) AS facility, description, base_price, standard_cost, on_hand,
                  on_order, booked, labor_cost, material_cost, overhead_cost,
                  upper(rtrim(purchased)) AS purchased FROM item_master),
j AS (SELECT upper(rtrim(job_number)) AS job_number, upper(rtrim(part_number)) AS part_number,
             upper(rtrim(revision)) AS revision, due_date, quantity,
             upper(rtrim(customer_number)) AS customer_number, upper(rtrim(status)) AS status,
             release_date FROM jobs),
c AS (SELECT upper(rtrim(job_number)) AS job_number, labor, material, overhead, setup, subcontract,
             other_cost FROM job_costs),
h AS (SELECT upper(rtrim(so_number)) AS so_number, upper(rtrim(customer_number)) AS customer_number,
             customer_name, order_date FROM so_headers),
l AS (SELECT upper(rtrim(so_number)) AS so_number, upper(rtrim(line_number)) AS line_number,
             upper(rtrim(part_number)) AS part_number, upper(rtrim(revision)) AS revision,
             upper(rtrim(item_status)) AS item_status, quantity, price FROM so_lines),
r AS (SELECT upper(rtrim(so_number)) AS so_number, upper(rtrim(line_number)) AS line_number,
             upper(rtrim(release_number)) AS release_number, net_price FROM so_releases)
SELECT 'duplicate_key' AS "check", 'item_master' AS table_name,
       concat_ws('|', coalesce(part_number, ''), coalesce(revision, ''), coalesce(facility, '')) AS key_value,
       CAST(count(*) AS BIGINT) AS row_count
FROM i GROUP BY part_number, revision, facility HAVING count(*) > 1 AND count(DISTINCT i) > 1
UNION ALL
SELECT 'duplicate_key', 'jobs', coalesce(job_number, ''), count(*) FROM j GROUP BY job_number
HAVING count(*) > 1 AND count(DISTINCT j) > 1
UNION ALL
SELECT 'duplicate_key', 'job_costs', coalesce(job_number, ''), count(*) FROM c GROUP BY job_number
HAVING count(*) > 1 AND count(DISTINCT c) > 1
UNION ALL
SELECT 'duplicate_key', 'so_headers', coalesce(so_number, ''), count(*) FROM h GROUP BY so_number
HAVING count(*) > 1 AND count(DISTINCT h) > 1
UNION ALL
SELECT 'duplicate_key', 'so_lines', concat_ws('|', coalesce(so_number, ''), coalesce(line_number, '')),
       count(*) FROM l GROUP BY so_number, line_number HAVING count(*) > 1 AND count(DISTINCT l) > 1
UNION ALL
SELECT 'duplicate_key', 'so_releases',
       concat_ws('|', coalesce(so_number, ''), coalesce(line_number, ''), coalesce(release_number, '')),
       count(*) FROM r GROUP BY so_number, line_number, release_number
HAVING count(*) > 1 AND count(DISTINCT r) > 1
UNION ALL
SELECT 'orphan', 'job_costs', coalesce(job_number, ''), count(*) FROM c
WHERE job_number NOT IN (SELECT job_number FROM j WHERE job_number IS NOT NULL) GROUP BY job_number
UNION ALL
SELECT 'orphan', 'so_lines', concat_ws('|', coalesce(so_number, ''), coalesce(line_number, '')), count(*)
FROM l WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.so_number = l.so_number) GROUP BY so_number, line_number
UNION ALL
SELECT 'orphan', 'so_releases',
       concat_ws('|', coalesce(so_number, ''), coalesce(line_number, ''), coalesce(release_number, '')),
       count(*)
FROM r WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.so_number = r.so_number AND l.line_number = r.line_number)
GROUP BY so_number, line_number, release_number
