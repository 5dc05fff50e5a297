-- uses: timed_history
SELECT data, hora_ref, nomeestacao, hour_start FROM timed_history
