-- Per RFQ part: known in the item master, built or sold in the last five years, and when last.
WITH keys AS (
  SELECT DISTINCT upper(rtrim(part_number)) AS part_number FROM rfq_lines
  WHERE part_number IS NOT NULL AND rtrim(part_number) <> ''),
mh AS (SELECT upper(rtrim(part_number)) AS part_number, release_date FROM jobs
       WHERE upper(rtrim(status)) IN ('CLOSED', 'RELEASED')
         AND release_date >= TIMESTAMP '2021-12-01 00:00:00'),
h AS (SELECT upper(rtrim(so_number)) AS so_number, order_date FROM so_headers),
l AS (SELECT upper(rtrim(so_number)) AS so_number, upper(rtrim(line_number)) AS line_number,
             upper(rtrim(part_number)) AS part_number FROM so_lines),
r AS (SELECT DISTINCT upper(rtrim(so_number)) AS so_number, upper(rtrim(line_number)) AS line_number
      FROM so_releases),
sh AS (SELECT l.part_number, h.order_date FROM l JOIN h USING (so_number)
       JOIN r USING (so_number, line_number)
       WHERE h.order_date >= TIMESTAMP '2021-12-01 00:00:00')
SELECT k.part_number,
       EXISTS (SELECT 1 FROM item_master i WHERE upper(rtrim(i.part_number)) = k.part_number) AS in_item_master,
       (SELECT count(*) FROM mh WHERE mh.part_number = k.part_number) > 0 AS built_before,
       (SELECT max(release_date) FROM mh WHERE mh.part_number = k.part_number) AS last_release_date,
       (SELECT count(*) FROM sh WHERE sh.part_number = k.part_number) > 0 AS sold_before,
       (SELECT max(order_date) FROM sh WHERE sh.part_number = k.part_number) AS last_order_date
FROM keys k
