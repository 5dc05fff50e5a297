-- uses: named_readings, scored_names
SELECT * FROM named_readings SEMI JOIN scored_names USING (nome)
