-- uses: tolerant_heights
SELECT line_no AS tide_order, datahora, am FROM tolerant_heights
WHERE file_name = 'mare_em_edicao.csv'
