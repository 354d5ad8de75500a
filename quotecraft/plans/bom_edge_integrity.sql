-- Bill-of-material edges with each issue they have.
WITH b AS (SELECT upper(rtrim(parent_part)) AS parent_part, upper(rtrim(parent_revision)) AS parent_revision,
                  upper(rtrim(component_part)) AS component_part,
                  upper(rtrim(component_revision)) AS component_revision, quantity FROM bom_edges),
i AS (SELECT DISTINCT upper(rtrim(part_number)) AS p, upper(rtrim(revision)) AS r FROM item_master),
e AS (SELECT parent_part, parent_revision, component_part, component_revision, quantity,
             CAST(count(*) AS BIGINT) AS copies FROM b GROUP BY ALL),
conf AS (SELECT parent_part, parent_revision, component_part, component_revision FROM e
         GROUP BY ALL HAVING count(DISTINCT quantity) + max(CAST(quantity IS NULL AS INT)) > 1),
issues AS (
  SELECT e.*, 'self_loop' AS issue FROM e WHERE parent_part = component_part
  UNION ALL
  SELECT e.*, 'missing_component' FROM e
  WHERE NOT EXISTS (SELECT 1 FROM i WHERE i.p = e.component_part AND i.r = e.component_revision)
  UNION ALL
  SELECT e.*, 'missing_parent' FROM e
  WHERE NOT EXISTS (SELECT 1 FROM i WHERE i.p = e.parent_part AND i.r = e.parent_revision)
  UNION ALL
  SELECT e.*, 'zero_quantity' FROM e WHERE quantity IS NULL OR quantity = 0
  UNION ALL
  SELECT e.*, 'repeated' FROM e WHERE copies > 1
  UNION ALL
  SELECT e.*, 'conflicting_quantity' FROM e
  WHERE EXISTS (SELECT 1 FROM conf c WHERE c.parent_part = e.parent_part
                AND c.parent_revision = e.parent_revision AND c.component_part = e.component_part
                AND c.component_revision IS NOT DISTINCT FROM e.component_revision))
SELECT parent_part, parent_revision, component_part, component_revision, quantity, issue, copies
FROM issues
