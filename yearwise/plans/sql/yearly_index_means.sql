-- Mean pure-alcohol index per year 2017-2023, rounded.
SELECT year::INTEGER AS period, printf('%.2f', avg(((((((wine * 0.12::DOUBLE + beer * 0.05::DOUBLE) + vodka * 0.40::DOUBLE) + sparkling_wine * 0.12::DOUBLE) + brandy * 0.40::DOUBLE) + cider * 0.05::DOUBLE) + liqueurs * 0.20::DOUBLE)))::DOUBLE + 0.0 AS mean
FROM annual_panel WHERE year BETWEEN 2017 AND 2023 GROUP BY year
