-- Every part's ten latest qualifying closed jobs with recency rank, cost rank and trim flag.
WITH j AS (
  SELECT upper(rtrim(job_number)) AS job_number, upper(rtrim(part_number)) AS part_number,
         upper(rtrim(revision)) AS revision, release_date, quantity, upper(rtrim(status)) AS status
  FROM jobs),
c AS (SELECT upper(rtrim(job_number)) AS job_number,
             labor + material + overhead + setup + subcontract + other_cost AS total FROM job_costs),
q AS (SELECT j.job_number, j.part_number, j.revision, j.release_date,
             CAST(c.total AS DOUBLE) / CAST(j.quantity AS DOUBLE) AS unit_cost
      FROM j JOIN c USING (job_number)
      WHERE j.status = 'CLOSED' AND j.quantity <> 0
        AND j.release_date > TIMESTAMP '2021-12-01 00:00:00'),
recent AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY part_number
                               ORDER BY release_date DESC, job_number DESC) AS recency_rank
  FROM q) WHERE recency_rank <= 10),
ranked AS (SELECT *, row_number() OVER (PARTITION BY part_number
                                        ORDER BY unit_cost ASC NULLS FIRST, job_number ASC) AS cost_rank
           FROM recent)
SELECT job_number, part_number, revision, release_date, unit_cost,
       CAST(recency_rank AS INTEGER) AS recency_rank, CAST(cost_rank AS INTEGER) AS cost_rank,
       cost_rank BETWEEN 2 AND 9 AS kept
FROM ranked
