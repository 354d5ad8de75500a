-- Overview of the RFQ history report: rows and distinct parts of manufacturing history,
-- sales history and average cost.
WITH keys AS (
  SELECT DISTINCT upper(rtrim(part_number)) AS part_number FROM rfq_lines
  WHERE part_number IS NOT NULL AND rtrim(part_number) <> ''),
j AS (
  SELECT upper(rtrim(job_number)) AS job_number, upper(rtrim(part_number)) AS part_number,
         upper(rtrim(revision)) AS revision, quantity, upper(rtrim(status)) AS status, release_date
  FROM jobs),
c AS (SELECT upper(rtrim(job_number)) AS job_number,
             labor + material + overhead + setup + subcontract + other_cost AS total FROM job_costs),
mh AS (SELECT j.part_number FROM j JOIN keys USING (part_number)
       WHERE j.status IN ('CLOSED', 'RELEASED') AND j.release_date >= TIMESTAMP '2021-12-01 00:00:00'),
h AS (SELECT upper(rtrim(so_number)) AS so_number, order_date FROM so_headers),
l AS (SELECT upper(rtrim(so_number)) AS so_number, upper(rtrim(line_number)) AS line_number,
             upper(rtrim(part_number)) AS part_number FROM so_lines),
r AS (SELECT DISTINCT upper(rtrim(so_number)) AS so_number, upper(rtrim(line_number)) AS line_number
      FROM so_releases),
sh AS (SELECT l.part_number FROM l JOIN keys USING (part_number) JOIN h USING (so_number)
       JOIN r USING (so_number, line_number)
       WHERE h.order_date >= TIMESTAMP '2021-12-01 00:00:00'),
ac AS (SELECT upper(rtrim(i.part_number)) AS part_number FROM item_master i
       JOIN keys k ON k.part_number = upper(rtrim(i.part_number)))
SELECT 'Manufacturing History' AS category, CAST(count(*) AS BIGINT) AS records,
       CAST(count(DISTINCT part_number) AS BIGINT) AS unique_parts FROM mh
UNION ALL
SELECT 'Sales History', count(*), count(DISTINCT part_number) FROM sh
UNION ALL
SELECT 'Cost Analysis', count(*), count(DISTINCT part_number) FROM ac
