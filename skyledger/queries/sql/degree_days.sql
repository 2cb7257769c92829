-- uses: daily_extremes
SELECT city, month, count(*)::INT AS days, (count(*) FILTER (low < 0))::INT AS frost_days,
       round(sum(greatest(18 - midpoint, 0)), 2)::DOUBLE AS heating_degree_days,
       round(sum(greatest(midpoint - 18, 0)), 2)::DOUBLE AS cooling_degree_days
FROM (SELECT *, (low::DECIMAL(28, 9) + high::DECIMAL(28, 9)) * 0.5 AS midpoint FROM daily_extremes)
GROUP BY city, month
