-- Buyers by month of first order, and how many of them order in each later month.
WITH active AS (SELECT DISTINCT lower(email) AS buyer, CAST(date_trunc('month', created_at) AS DATE) AS month FROM shop_orders),
     cohorts AS (SELECT buyer, MIN(month) AS cohort FROM active GROUP BY 1),
     sizes AS (SELECT cohort, COUNT(*) AS buyers FROM cohorts GROUP BY 1),
     grid AS (SELECT cohort, buyers, CAST(unnest(generate_series(cohort, (SELECT MAX(month) FROM active), INTERVAL 1 MONTH)) AS DATE) AS month FROM sizes),
     counts AS (SELECT cohort, month, COUNT(*) AS active FROM active JOIN cohorts USING (buyer) GROUP BY 1, 2)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_after, buyers,
       COALESCE(active, 0) AS active, COALESCE(active, 0) / CAST(buyers AS DOUBLE) AS share
FROM grid LEFT JOIN counts USING (cohort, month)
