-- Item-master rows of the RFQ parts with each part's latest sales line.
WITH keys AS (
  SELECT DISTINCT upper(rtrim(part_number)) AS part_number FROM rfq_lines
  WHERE part_number IS NOT NULL AND rtrim(part_number) <> ''),
i AS (SELECT upper(rtrim(part_number)) AS part_number, upper(rtrim(revision)) AS revision,
             lower(trim(facility)) AS facility, base_price, on_hand, on_order, booked, labor_cost,
             material_cost, overhead_cost, description FROM item_master),
l AS (SELECT upper(rtrim(so_number)) AS so_number, upper(rtrim(line_number)) AS line_number,
             upper(rtrim(part_number)) AS part_number, upper(rtrim(revision)) AS revision,
             price, quantity FROM so_lines),
latest AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY part_number ORDER BY so_number DESC, line_number DESC) AS rn
  FROM l) WHERE rn = 1)
SELECT i.part_number, i.revision, i.facility, i.base_price, i.on_hand, i.on_order, i.booked,
       i.labor_cost, i.material_cost, i.overhead_cost, i.description, latest.so_number,
       latest.revision AS last_order_revision, latest.price AS so_price,
       latest.quantity AS last_order_qty
FROM i JOIN keys USING (part_number) LEFT JOIN latest USING (part_number)
