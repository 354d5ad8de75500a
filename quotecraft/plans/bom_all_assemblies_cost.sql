-- Bill-of-material walks from every top-level made assembly (a parent that is never a
-- component), kept to made default-facility items, with standard and trimmed average cost.
WITH RECURSIVE e AS (
  SELECT DISTINCT upper(rtrim(parent_part)) AS pp, upper(rtrim(parent_revision)) AS pr,
         upper(rtrim(component_part)) AS cp, upper(rtrim(component_revision)) AS cr, quantity AS q
  FROM bom_edges),
i AS (SELECT upper(rtrim(part_number)) AS p, upper(rtrim(revision)) AS r,
             lower(trim(facility)) AS f, upper(rtrim(purchased)) AS purchased, standard_cost
      FROM item_master),
roots AS (
  SELECT DISTINCT e.pp AS rp, e.pr AS rr FROM e
  WHERE NOT EXISTS (SELECT 1 FROM e c WHERE c.cp = e.pp AND c.cr = e.pr)
    AND EXISTS (SELECT 1 FROM i WHERE i.p = e.pp AND i.r = e.pr AND i.f = 'default'
                AND i.purchased IS NOT NULL AND i.purchased <> 'Y')),
walk(root_part, root_revision, parent_part, parent_revision, component_part, component_revision,
     quantity, bom_level) AS (
  SELECT rp, rr, rp, rr, rp, rr, CAST(1 AS DECIMAL(17,5)), 0 FROM roots
  UNION
  SELECT w.root_part, w.root_revision, e.pp, e.pr, e.cp, e.cr, e.q, w.bom_level + 1
  FROM walk w JOIN e ON e.pp = w.component_part AND e.pr = w.component_revision
  WHERE w.bom_level < 101),
j AS (
  SELECT upper(rtrim(job_number)) AS job_number, upper(rtrim(part_number)) AS part_number,
         upper(rtrim(revision)) AS revision, release_date, quantity, upper(rtrim(status)) AS status
  FROM jobs),
c AS (SELECT upper(rtrim(job_number)) AS job_number,
             labor + material + overhead + setup + subcontract + other_cost AS total FROM job_costs),
q AS (SELECT j.job_number, j.part_number, j.revision, j.release_date,
             CAST(c.total AS DOUBLE) / CAST(j.quantity AS DOUBLE) AS unit_cost
      FROM j JOIN c USING (job_number)
      WHERE j.status = 'CLOSED' AND j.quantity <> 0
        AND j.release_date > TIMESTAMP '2024-12-01 00:00:00'),
recent AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY part_number
                               ORDER BY release_date DESC, job_number DESC) AS rn FROM q)
  WHERE rn <= 10),
ranked AS (SELECT *, row_number() OVER (PARTITION BY part_number
                                        ORDER BY unit_cost ASC NULLS FIRST, job_number ASC) AS cost_rank
           FROM recent),
avgs AS (SELECT part_number, revision, avg(unit_cost) AS average_cost,
                CAST(count(*) AS BIGINT) AS job_count
         FROM ranked WHERE cost_rank BETWEEN 2 AND 9 GROUP BY part_number, revision)
SELECT DISTINCT w.root_part, w.root_revision, rtrim(w.parent_part) || ' - ' AS parent_label,
       w.parent_revision, w.component_part, w.component_revision, w.quantity,
       CAST(w.bom_level AS INTEGER) AS bom_level, i.standard_cost, a.average_cost, a.job_count
FROM walk w
JOIN i ON i.p = w.component_part AND i.r = w.component_revision AND i.f = 'default'
      AND i.purchased IS NOT NULL AND i.purchased <> 'Y'
LEFT JOIN avgs a ON a.part_number = w.component_part AND a.revision = w.component_revision
