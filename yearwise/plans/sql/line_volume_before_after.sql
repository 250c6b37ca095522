-- Weighted order-line volume before and from 2000.
WITH idx AS (
  SELECT year(l_shipdate)::INTEGER AS period,
         ((l_quantity * 0.4::DOUBLE + l_extendedprice * 0.001::DOUBLE) + l_discount * 12.0::DOUBLE)
         + l_tax * 5.0::DOUBLE AS v
  FROM lineitem),
sides AS (SELECT avg(CASE WHEN period < 2000 THEN v END) AS b,
                 avg(CASE WHEN period >= 2000 THEN v END) AS a FROM idx)
SELECT printf('%.2f', b)::DOUBLE + 0.0 AS mean_before, printf('%.2f', a)::DOUBLE + 0.0 AS mean_after,
       printf('%.2f', (a / nullif(b, 0) - 1) * 100)::DOUBLE + 0.0 AS pct_change
FROM sides
