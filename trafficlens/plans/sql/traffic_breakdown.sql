SELECT grouping(day) = 1 AS all_days, grouping(cms_type) = 1 AS all_types, grouping(city) = 1 AS all_cities,
       day, cms_type, city, count(*) AS hits, sum(traffic)::BIGINT AS traffic, count(DISTINCT ip) AS visitors
FROM access_facts GROUP BY CUBE (day, cms_type, city)
