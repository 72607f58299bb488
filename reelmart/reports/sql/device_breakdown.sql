SELECT grouping(browser, platform, mobile)::INT AS rolled_up, browser, platform, mobile AS is_mobile,
       count(*) AS plays, count(DISTINCT visitor_key) AS visitors, avg((pct >= 0.95)::INT) AS completion_rate
FROM (SELECT visitor_key, pct, user_agent_details.* FROM plays) GROUP BY CUBE (browser, platform, mobile)
