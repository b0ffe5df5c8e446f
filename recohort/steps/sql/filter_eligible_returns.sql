-- uses: left_join_first_install
SELECT *, CAST(install_time AS DATE) - CAST(last_active AS DATE) AS days_away
FROM left_join_first_install
WHERE CASE reinstall_type
          WHEN 'lost' THEN NOT has_install
          WHEN 're-engagement' THEN false
          ELSE first_install_time <= install_time AND days_away >= 30
      END
