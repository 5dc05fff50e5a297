-- uses: strict_heights
SELECT line_no AS tide_order, datahora, am FROM strict_heights
WHERE file_name = 'mare_publicada.csv'
