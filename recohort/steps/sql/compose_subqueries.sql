-- uses: cohort_members
SELECT * EXCLUDE (install_month) FROM cohort_members
