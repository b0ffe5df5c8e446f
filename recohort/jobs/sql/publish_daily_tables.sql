-- The second day repeats every statement that depends on the run date.
-- uses: cohort_report
WITH second_day AS (
    WITH run_midnight AS (SELECT TIMESTAMP '2023-12-02' AS run_time),
         return_timeline AS ({return_timeline}),
         eligible_candidates AS ({eligible_candidates}),
         eligible_returns AS ({eligible_returns}),
         candidate_revenue AS ({candidate_revenue}),
         reinstall_revenue AS ({reinstall_revenue}),
         attribution_ledger AS ({attribution_ledger}),
         grouped_ledger AS ({grouped_ledger}),
         cohort_report AS ({cohort_report})
    FROM ({published_totals})
)
FROM ({published_totals}) UNION ALL FROM second_day
