-- For every part ever sold, its line with the highest order number, then line number.
WITH l AS (SELECT upper(rtrim(so_number)) AS so_number, upper(rtrim(line_number)) AS line_number,
                  upper(rtrim(part_number)) AS part_number, upper(rtrim(revision)) AS revision,
                  price, quantity FROM so_lines)
SELECT part_number, so_number, line_number, revision, price, quantity FROM (
  SELECT *, row_number() OVER (PARTITION BY part_number ORDER BY so_number DESC, line_number DESC) AS rn
  FROM l) WHERE rn = 1
