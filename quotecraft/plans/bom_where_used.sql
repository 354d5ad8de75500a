-- Every assembly above each quoted part's component revisions, with the shortest distance.
WITH RECURSIVE e AS (
  SELECT DISTINCT upper(rtrim(parent_part)) AS pp, upper(rtrim(parent_revision)) AS pr,
         upper(rtrim(component_part)) AS cp, upper(rtrim(component_revision)) AS cr
  FROM bom_edges WHERE parent_revision IS NOT NULL AND component_revision IS NOT NULL),
keys AS (
  SELECT DISTINCT upper(rtrim(part_number)) AS part_number FROM rfq_lines
  WHERE part_number IS NOT NULL AND rtrim(part_number) <> ''),
up(part_number, component_revision, node_part, node_revision, depth) AS (
  SELECT DISTINCT e.cp, e.cr, e.pp, e.pr, 1 FROM e JOIN keys ON keys.part_number = e.cp
  UNION
  SELECT u.part_number, u.component_revision, e.pp, e.pr, u.depth + 1
  FROM up u JOIN e ON e.cp = u.node_part AND e.cr = u.node_revision
  WHERE u.depth < 101)
SELECT part_number, component_revision, node_part AS assembly_part,
       node_revision AS assembly_revision, CAST(min(depth) AS INTEGER) AS min_depth
FROM up GROUP BY ALL
