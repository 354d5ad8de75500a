-- The RFQ parts' item-master rows beside the trimmed average cost of their (part, revision).
WITH keys AS (
  SELECT DISTINCT upper(rtrim(part_number)) AS part_number FROM rfq_lines
  WHERE part_number IS NOT NULL AND rtrim(part_number) <> ''),
j AS (
  SELECT upper(rtrim(job_number)) AS job_number, upper(rtrim(part_number)) AS part_number,
         upper(rtrim(revision)) AS revision, release_date, quantity, upper(rtrim(status)) AS status
  FROM jobs),
c AS (SELECT upper(rtrim(job_number)) AS job_number,
             labor + material + overhead + setup + subcontract + other_cost AS total FROM job_costs),
q AS (SELECT j.job_number, j.part_number, j.revision, j.release_date,
             CAST(c.total AS DOUBLE) / CAST(j.quantity AS DOUBLE) AS unit_cost
      FROM j JOIN c USING (job_number) JOIN keys USING (part_number)
      WHERE j.status = 'CLOSED' AND j.quantity <> 0
        AND j.release_date > TIMESTAMP '2021-12-01 00:00:00'),
recent AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY part_number
                               ORDER BY release_date DESC, job_number DESC) AS recency_rank
  FROM q) WHERE recency_rank <= 10),
ranked AS (SELECT *, row_number() OVER (PARTITION BY part_number
                                        ORDER BY unit_cost ASC NULLS FIRST, job_number ASC) AS cost_rank
           FROM recent),
avgs AS (SELECT part_number, revision, avg(unit_cost) AS average_cost,
                CAST(count(*) AS BIGINT) AS job_count
         FROM ranked WHERE cost_rank BETWEEN 2 AND 9 GROUP BY part_number, revision),
i AS (SELECT upper(rtrim(part_number)) AS part_number, upper(rtrim(revision)) AS revision,
             lower(trim(facility)) AS facility, description, standard_cost FROM item_master)
SELECT i.part_number, i.revision, i.facility, i.description, i.standard_cost,
       avgs.average_cost, avgs.job_count
FROM i JOIN keys USING (part_number) LEFT JOIN avgs USING (part_number, revision)
