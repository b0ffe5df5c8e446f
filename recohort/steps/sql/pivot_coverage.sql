-- uses: coverage_matrix
SELECT * FROM coverage_matrix
