-- uses: normal_reinstalls
SELECT * FROM normal_reinstalls
