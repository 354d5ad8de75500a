-- Closed and released jobs of the RFQ parts due on or after 2022-10-23 (1,500 days back).
WITH keys AS (
  SELECT DISTINCT upper(rtrim(part_number)) AS part_number FROM rfq_lines
  WHERE part_number IS NOT NULL AND rtrim(part_number) <> ''),
j AS (
  SELECT upper(rtrim(job_number)) AS job_number, upper(rtrim(part_number)) AS part_number,
         upper(rtrim(revision)) AS revision, due_date, quantity,
         upper(rtrim(customer_number)) AS customer_number, upper(rtrim(status)) AS status FROM jobs),
c AS (SELECT upper(rtrim(job_number)) AS job_number, labor, material, overhead, setup,
             subcontract FROM job_costs)
SELECT j.job_number, j.part_number, j.revision, j.due_date, j.quantity, j.customer_number,
       j.status, c.labor, c.material, c.overhead, c.setup, c.subcontract
FROM j JOIN keys USING (part_number) LEFT JOIN c USING (job_number)
WHERE j.status IN ('CLOSED', 'RELEASED') AND j.due_date >= TIMESTAMP '2022-10-23 00:00:00'
