-- uses: counted_install_records
SELECT *, count(*) AS weight FROM counted_install_records GROUP BY ALL
