-- Pairs of parts on five or more common orders, with how much more often than by chance.
WITH held AS (SELECT DISTINCT upper(rtrim(so_number)) AS so_number, upper(rtrim(part_number)) AS part_number FROM so_lines),
counts AS (SELECT part_number, count(*) AS orders FROM held GROUP BY part_number),
pairs AS (SELECT a.part_number, b.part_number AS other_part, count(*) AS orders_together
          FROM held a JOIN held b ON a.so_number = b.so_number AND a.part_number < b.part_number
          GROUP BY ALL HAVING count(*) >= 5)
SELECT p.part_number, p.other_part, p.orders_together, a.orders AS part_orders, b.orders AS other_orders,
       p.orders_together * (SELECT count(DISTINCT so_number) FROM held) / (a.orders * b.orders) AS lift
FROM pairs p JOIN counts a ON a.part_number = p.part_number JOIN counts b ON b.part_number = p.other_part
