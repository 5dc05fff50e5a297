-- uses: closed_file_rain as rain, published_tide as tide, scored_hours
SELECT * EXCLUDE (batch, hour_start), batch AS file_name
FROM scored_hours
QUALIFY batch = max(batch) OVER (PARTITION BY nomeestacao, hour_start)
