SELECT TIMESTAMP '2023-12-01' AS run_time
