-- Every item row's trimmed average job cost against its standard cost, flagged beyond 10%.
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
                               ORDER BY release_date DESC, job_number DESC) AS rn FROM q)
  WHERE rn <= 10),
ranked AS (SELECT *, row_number() OVER (PARTITION BY part_number
                                        ORDER BY unit_cost ASC NULLS FIRST, job_number ASC) AS cost_rank
           FROM recent),
avgs AS (SELECT part_number, revision, avg(unit_cost) AS average_cost,
                CAST(count(*) AS BIGINT) AS job_count
         FROM ranked WHERE cost_rank BETWEEN 2 AND 9 GROUP BY part_number, revision),
i AS (SELECT upper(rtrim(part_number)) AS part_number, upper(rtrim(revision)) AS revision,
             lower(trim(facility)) AS facility, standard_cost FROM item_master),
v AS (SELECT i.part_number, i.revision, i.facility, i.standard_cost, a.average_cost, a.job_count,
             a.average_cost - CAST(i.standard_cost AS DOUBLE) AS cost_variance,
             CASE WHEN i.standard_cost > 0
                  THEN (a.average_cost - CAST(i.standard_cost AS DOUBLE)) / CAST(i.standard_cost AS DOUBLE)
             END AS variance_ratio
      FROM i LEFT JOIN avgs a USING (part_number, revision))
SELECT *, CASE WHEN average_cost IS NULL THEN 'no_history'
               WHEN variance_ratio IS NULL THEN 'no_standard'
               WHEN variance_ratio > 0.1 THEN 'over'
               WHEN variance_ratio < -0.1 THEN 'under'
               ELSE 'within' END AS variance_flag
FROM v
