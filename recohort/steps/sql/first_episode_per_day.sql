-- uses: return_timeline
SELECT * FROM return_timeline
