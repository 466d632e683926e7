-- uses: process_data
SELECT * EXCLUDE (dataset) FROM process_data WHERE dataset = 'train'
