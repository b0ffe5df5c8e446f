-- uses: cohort_ltv_curve
SELECT app_short, install_month, cohort_users, count(*) AS points,
       regr_intercept(revenue_per_user, ln(1 + age_months)) AS intercept,
       regr_slope(revenue_per_user, ln(1 + age_months)) AS slope,
       intercept + slope * ln(24) AS projected_per_user,
       projected_per_user * cohort_users AS projected_revenue
FROM cohort_ltv_curve
GROUP BY app_short, install_month, cohort_users
HAVING points >= 3
