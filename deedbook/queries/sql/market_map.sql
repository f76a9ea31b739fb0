-- uses: mapped
SELECT * FROM mapped
