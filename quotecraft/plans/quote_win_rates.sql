-- Quoted lines decided in the last five years: how many were won and at what prices, by part and customer.
WITH decided AS (
  SELECT upper(rtrim(part_number)) AS part_number, upper(rtrim(customer_number)) AS customer_number,
         upper(rtrim(outcome)) = 'WON' AS is_won, CAST(quoted_price AS DOUBLE) AS price
  FROM rfq_outcomes
  WHERE upper(rtrim(outcome)) IN ('WON', 'LOST') AND decision_date >= TIMESTAMP '2021-12-01')
SELECT part_number, customer_number, count(*) AS decided, count(*) FILTER (is_won) AS won,
       count(*) FILTER (is_won) / count(*) AS win_rate,
       CASE WHEN grouping(part_number) = 0 THEN avg(price) FILTER (is_won) END AS mean_won_price,
       CASE WHEN grouping(part_number) = 0 THEN avg(price) FILTER (NOT is_won) END AS mean_lost_price
FROM decided
GROUP BY CUBE (part_number, customer_number)
HAVING count(*) > 0
