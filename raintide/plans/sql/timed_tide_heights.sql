-- uses: tolerant_heights
SELECT * FROM tolerant_heights
