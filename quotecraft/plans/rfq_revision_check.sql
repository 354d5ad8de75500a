-- Quoted revision of each RFQ part against item-master revisions and the revision last built.
WITH r AS (
  SELECT rfq_row, NULLIF(upper(rtrim(part_number)), '') AS part_number,
         NULLIF(upper(rtrim(revision)), '') AS revision FROM rfq_lines),
keys AS (SELECT DISTINCT part_number FROM r WHERE part_number IS NOT NULL),
firstrev AS (SELECT part_number, revision FROM (
  SELECT *, row_number() OVER (PARTITION BY part_number ORDER BY rfq_row) AS rn
  FROM r WHERE part_number IS NOT NULL AND revision IS NOT NULL) WHERE rn = 1),
quoted AS (SELECT k.part_number, coalesce(f.revision, '05') AS quoted_revision
           FROM keys k LEFT JOIN firstrev f USING (part_number)),
mh AS (SELECT upper(rtrim(job_number)) AS job_number, upper(rtrim(part_number)) AS part_number,
              upper(rtrim(revision)) AS revision, release_date FROM jobs
       WHERE upper(rtrim(status)) IN ('CLOSED', 'RELEASED')
         AND release_date >= TIMESTAMP '2021-12-01 00:00:00'),
latest AS (SELECT part_number, revision FROM (
  SELECT *, row_number() OVER (PARTITION BY part_number ORDER BY release_date DESC, job_number DESC) AS rn
  FROM mh) WHERE rn = 1)
SELECT q.part_number, q.quoted_revision,
       EXISTS (SELECT 1 FROM item_master i WHERE upper(rtrim(i.part_number)) = q.part_number
               AND upper(rtrim(i.revision)) = q.quoted_revision) AS revision_in_item_master,
       l.revision AS latest_built_revision,
       EXISTS (SELECT 1 FROM mh WHERE mh.part_number = q.part_number
               AND mh.revision = q.quoted_revision) AS built_at_quoted_revision
FROM quoted q LEFT JOIN latest l USING (part_number)
