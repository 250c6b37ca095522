-- Weighted supplier-year volume by part type, before and from 2000.
WITH panel AS (
  SELECT l_suppkey AS entity, year(l_shipdate)::INTEGER AS period,
         coalesce(sum(CASE WHEN lower(p_type) = 'economy' THEN l_quantity END), 0) AS economy,
         coalesce(sum(CASE WHEN lower(p_type) = 'large' THEN l_quantity END), 0) AS large,
         coalesce(sum(CASE WHEN lower(p_type) = 'medium' THEN l_quantity END), 0) AS medium,
         coalesce(sum(CASE WHEN lower(p_type) = 'promo' THEN l_quantity END), 0) AS promo,
         coalesce(sum(CASE WHEN lower(p_type) = 'small' THEN l_quantity END), 0) AS small,
         coalesce(sum(CASE WHEN lower(p_type) = 'standard' THEN l_quantity END), 0) AS standard
  FROM lineitem JOIN part ON l_partkey = p_partkey GROUP BY 1, 2),
idx AS (
  SELECT period, (((((economy * 0.05::DOUBLE + large * 0.40::DOUBLE) + medium * 0.20::DOUBLE)
         + promo * 0.12::DOUBLE) + small * 0.05::DOUBLE) + standard * 0.12::DOUBLE) AS v
  FROM panel),
sides AS (SELECT avg(CASE WHEN period < 2000 THEN v END) AS b,
                 avg(CASE WHEN period >= 2000 THEN v END) AS a FROM idx)
SELECT printf('%.2f', b)::DOUBLE + 0.0 AS mean_before, printf('%.2f', a)::DOUBLE + 0.0 AS mean_after,
       printf('%.2f', (a / nullif(b, 0) - 1) * 100)::DOUBLE + 0.0 AS pct_change
FROM sides
