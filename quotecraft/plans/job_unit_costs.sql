-- Every job with its cost-row flag, total cost and unit cost.
WITH j AS (
  SELECT upper(rtrim(job_number)) AS job_number, upper(rtrim(part_number)) AS part_number,
         upper(rtrim(revision)) AS revision, upper(rtrim(status)) AS status, release_date,
         quantity FROM jobs),
c AS (SELECT upper(rtrim(job_number)) AS job_number,
             labor + material + overhead + setup + subcontract + other_cost AS total
      FROM job_costs)
SELECT j.job_number, j.part_number, j.revision, j.status, j.release_date, j.quantity,
       c.job_number IS NOT NULL AS has_cost_row, CAST(c.total AS DOUBLE) AS total_cost,
       CASE WHEN j.quantity <> 0 THEN CAST(c.total AS DOUBLE) / CAST(j.quantity AS DOUBLE) END AS unit_cost
FROM j LEFT JOIN c USING (job_number)
