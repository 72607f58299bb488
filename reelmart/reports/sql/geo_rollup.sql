SELECT ['city', 'region', 'country', 'total'][1 + grouping(country) + grouping(region) + grouping(city)] AS level,
       country, region, city, count(*) AS plays, count(DISTINCT visitor_key) AS visitors, avg(pct) AS avg_percent
FROM plays GROUP BY ROLLUP (country, region, city)
