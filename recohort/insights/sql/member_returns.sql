-- Each cohort member, with the first day after their install on which they came back.
-- uses: cohort_members, usable_events
SELECT *,
       (SELECT min(e.install_date) FROM usable_events e
        WHERE e.app_short = m.app_short AND e.user_id = m.user_id
          AND e.install_date > m.install_date) AS return_date
FROM cohort_members m
