-- Per quoted root: deepest level, distinct nodes and explosion rows.
WITH RECURSIVE e AS (
  SELECT DISTINCT upper(rtrim(parent_part)) AS pp, upper(rtrim(parent_revision)) AS pr,
         upper(rtrim(component_part)) AS cp, upper(rtrim(component_revision)) AS cr, quantity AS q
  FROM bom_edges),
i AS (SELECT DISTINCT upper(rtrim(part_number)) AS p, upper(rtrim(revision)) AS r FROM item_master),
roots AS (
  SELECT DISTINCT NULLIF(upper(rtrim(part_number)), '') AS rp, NULLIF(upper(rtrim(revision)), '') AS rr
  FROM rfq_lines),
walk(root_part, root_revision, parent_part, parent_revision, component_part, component_revision,
     quantity, bom_level) AS (
  SELECT rp, rr, rp, rr, rp, rr, CAST(1 AS DECIMAL(17,5)), 0 FROM roots
  WHERE rp IS NOT NULL AND rr IS NOT NULL AND EXISTS (SELECT 1 FROM i WHERE i.p = rp AND i.r = rr)
  UNION
  SELECT w.root_part, w.root_revision, e.pp, e.pr, e.cp, e.cr, e.q, w.bom_level + 1
  FROM walk w JOIN e ON e.pp = w.component_part AND e.pr = w.component_revision
  WHERE w.bom_level < 101)
SELECT root_part, root_revision, CAST(max(bom_level) AS INTEGER) AS max_level,
       CAST(count(DISTINCT (component_part, component_revision)) AS BIGINT) AS node_count,
       CAST(count(*) AS BIGINT) AS row_count
FROM walk GROUP BY root_part, root_revision
