-- uses: cohort_report
SELECT COLUMNS(lambda name: NOT regexp_matches(name, '^(payers|revenue)_')) FROM cohort_report
