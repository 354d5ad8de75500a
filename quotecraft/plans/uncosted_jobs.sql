-- Closed or released jobs with no cost row.
SELECT upper(rtrim(job_number)) AS job_number, upper(rtrim(part_number)) AS part_number,
       upper(rtrim(revision)) AS revision, upper(rtrim(status)) AS status, release_date
FROM jobs j
WHERE upper(rtrim(status)) IN ('CLOSED', 'RELEASED')
  AND NOT EXISTS (SELECT 1 FROM job_costs c
                  WHERE upper(rtrim(c.job_number)) = upper(rtrim(j.job_number)))
