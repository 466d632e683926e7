-- uses: clean_merchants
SELECT * FROM clean_merchants
