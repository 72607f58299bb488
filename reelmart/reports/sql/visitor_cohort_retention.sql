WITH visits AS (
    SELECT visitor_key, day, date_trunc('week', min(day) OVER (PARTITION BY visitor_key))::DATE AS cohort_week
    FROM plays WHERE day IS NOT NULL AND visitor_key IS NOT NULL
),
sizes AS (SELECT cohort_week, count(DISTINCT visitor_key) AS cohort_size FROM visits GROUP BY ALL)
SELECT cohort_week, ((day - cohort_week) // 7)::INT AS week_number, cohort_size,
       count(DISTINCT visitor_key) AS active_visitors, active_visitors / cohort_size AS retention
FROM visits JOIN sizes USING (cohort_week) GROUP BY cohort_week, week_number, cohort_size
