-- Rows read and distinct conformed rows written for each of the seven ERP extracts.
SELECT 'item_master' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM item_master) AS rows_read,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT upper(rtrim(part_number)), upper(rtrim(revision)),
          lower(trim(facility)), description, base_price, standard_cost, on_hand, on_order, booked,
          labor_cost, material_cost, overhead_cost, upper(rtrim(purchased)) FROM item_master)) AS rows_written
UNION ALL
SELECT 'jobs', (SELECT count(*) FROM jobs),
       (SELECT count(*) FROM (SELECT DISTINCT upper(rtrim(job_number)), upper(rtrim(part_number)),
          upper(rtrim(revision)), due_date, quantity, upper(rtrim(customer_number)), upper(rtrim(status)),
          release_date FROM jobs))
UNION ALL
SELECT 'job_costs', (SELECT count(*) FROM job_costs),
       (SELECT count(*) FROM (SELECT DISTINCT upper(rtrim(job_number)), labor, material, overhead, setup,
          subcontract, other_cost FROM job_costs))
UNION ALL
SELECT 'so_headers', (SELECT count(*) FROM so_headers),
       (SELECT count(*) FROM (SELECT DISTINCT upper(rtrim(so_number)), upper(rtrim(customer_number)),
          customer_name, order_date FROM so_headers))
UNION ALL
SELECT 'so_lines', (SELECT count(*) FROM so_lines),
       (SELECT count(*) FROM (SELECT DISTINCT upper(rtrim(so_number)), upper(rtrim(line_number)),
          upper(rtrim(part_number)), upper(rtrim(revision)), upper(rtrim(item_status)), quantity, price
          FROM so_lines))
UNION ALL
SELECT 'so_releases', (SELECT count(*) FROM so_releases),
       (SELECT count(*) FROM (SELECT DISTINCT upper(rtrim(so_number)), upper(rtrim(line_number)),
          upper(rtrim(release_number)), net_price FROM so_releases))
UNION ALL
SELECT 'bom_edges', (SELECT count(*) FROM bom_edges),
       (SELECT count(*) FROM (SELECT DISTINCT upper(rtrim(parent_part)), upper(rtrim(parent_revision)),
          upper(rtrim(component_part)), upper(rtrim(component_revision)), quantity FROM bom_edges))
