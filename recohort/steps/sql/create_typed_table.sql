-- uses: lost_reinstalls
SELECT * FROM lost_reinstalls
