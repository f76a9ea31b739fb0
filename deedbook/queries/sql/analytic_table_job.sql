-- uses: analysis
SELECT * FROM analysis
