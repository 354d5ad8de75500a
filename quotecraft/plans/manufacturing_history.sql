-- Closed and released jobs of the RFQ parts released on or after 2021-12-01, with costs.
WITH keys AS (
  SELECT DISTINCT upper(rtrim(part_number)) AS part_number FROM rfq_lines
  WHERE part_number IS NOT NULL AND rtrim(part_number) <> ''),
j AS (
  SELECT upper(rtrim(job_number)) AS job_number, upper(rtrim(part_number)) AS part_number,
         upper(rtrim(revision)) AS revision, due_date, quantity,
         upper(rtrim(customer_number)) AS customer_number, upper(rtrim(status)) AS status,
         release_date FROM jobs),
c AS (SELECT upper(rtrim(job_number)) AS job_number, labor, material, overhead, setup,
             subcontract, other_cost FROM job_costs)
SELECT j.job_number, j.part_number, j.revision, j.due_date, j.quantity, j.customer_number,
       j.status, j.release_date, c.labor, c.material, c.overhead, c.setup, c.subcontract,
       c.other_cost,
       CAST(c.labor + c.material + c.overhead + c.setup + c.subcontract + c.other_cost AS DOUBLE) AS total_cost,
       CASE WHEN j.quantity <> 0 THEN
         CAST(c.labor + c.material + c.overhead + c.setup + c.subcontract + c.other_cost AS DOUBLE)
         / CAST(j.quantity AS DOUBLE) END AS unit_cost
FROM j JOIN keys USING (part_number) LEFT JOIN c USING (job_number)
WHERE j.status IN ('CLOSED', 'RELEASED') AND j.release_date >= TIMESTAMP '2021-12-01 00:00:00'
