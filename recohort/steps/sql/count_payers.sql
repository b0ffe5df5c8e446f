-- uses: cohort_report
SELECT COLUMNS(lambda name: NOT regexp_matches(name, '^(installs$|revenue_)')) FROM cohort_report
