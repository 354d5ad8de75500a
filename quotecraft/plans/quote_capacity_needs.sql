-- Hours that making each request for quote takes at each work center, beside the center's usual monthly hours.
WITH RECURSIVE lines AS (
  SELECT rfq_row, quote_number, nullif(upper(rtrim(part_number)), '') AS part, nullif(upper(rtrim(revision)), '') AS rev,
         CASE WHEN regexp_full_match(trim(quantity), '-?[0-9]+([.][0-9]+)?')
              THEN CAST(trunc(TRY_CAST(trim(quantity) AS DECIMAL(38,6))) AS BIGINT) END AS qty
  FROM rfq_lines),
quoted AS (
  SELECT quote_number, part, coalesce(arg_min(rev, rfq_row) FILTER (rev IS NOT NULL), '05') AS rev,
         coalesce(arg_min(coalesce(qty, 0), rfq_row), 0) AS qty
  FROM lines WHERE part IS NOT NULL GROUP BY ALL),
items AS (SELECT upper(rtrim(part_number)) AS part, upper(rtrim(revision)) AS rev, lower(trim(facility)) AS facility,
                 upper(rtrim(purchased)) AS purchased FROM item_master),
edges AS (
  SELECT DISTINCT upper(rtrim(parent_part)) AS parent, upper(rtrim(parent_revision)) AS parent_rev,
         upper(rtrim(component_part)) AS part, upper(rtrim(component_revision)) AS rev, quantity FROM bom_edges),
walk AS (
  SELECT quote_number, part, rev, CAST(qty AS DOUBLE) AS qty FROM quoted SEMI JOIN items USING (part, rev) WHERE qty > 0
  UNION ALL
  SELECT w.quote_number, e.part, e.rev, w.qty * CAST(coalesce(e.quantity, 0) AS DOUBLE)
  FROM walk w JOIN edges e ON e.parent = w.part AND e.parent_rev = w.rev),
nodes AS (
  SELECT quote_number, part, rev, sum(qty) AS qty FROM walk
  SEMI JOIN (SELECT part, rev FROM items WHERE facility = 'default' AND purchased <> 'Y') made USING (part, rev)
  GROUP BY ALL HAVING sum(qty) <> 0),
steps AS (SELECT upper(rtrim(job_number)) AS job, upper(rtrim(work_center)) AS center,
                 CAST(coalesce(setup_hours, 0) AS DOUBLE) AS setup, CAST(coalesce(run_hours, 0) AS DOUBLE) AS run FROM job_operations),
past AS (
  SELECT upper(rtrim(job_number)) AS job, upper(rtrim(part_number)) AS part, CAST(quantity AS DOUBLE) AS qty, release_date
  FROM jobs
  WHERE upper(rtrim(status)) = 'CLOSED' AND quantity > 0 AND release_date >= TIMESTAMP '2021-12-01'
    AND release_date < TIMESTAMP '2026-12-01' AND upper(rtrim(job_number)) IN (SELECT job FROM steps)),
made AS (SELECT part, sum(qty) AS qty, count(*) AS jobs FROM past GROUP BY part),
rates AS (SELECT part, center, sum(run) / any_value(made.qty) AS per_piece, sum(setup) / any_value(made.jobs) AS per_job
          FROM past JOIN steps USING (job) JOIN made USING (part) GROUP BY part, center),
monthly AS (SELECT center, sum(setup + run) / 12 AS hours FROM past JOIN steps USING (job)
            WHERE release_date >= TIMESTAMP '2025-12-01' GROUP BY center)
SELECT quote_number, center AS work_center, sum(nodes.qty * per_piece + per_job) AS needed_hours,
       coalesce(any_value(monthly.hours), 0) AS monthly_hours
FROM nodes JOIN rates USING (part) LEFT JOIN monthly USING (center)
GROUP BY ALL HAVING sum(nodes.qty * per_piece + per_job) > 0
