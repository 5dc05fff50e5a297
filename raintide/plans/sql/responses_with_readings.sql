-- uses: triaged
SELECT seq, codestacao, outcome, n_items FROM triaged WHERE outcome IN ('readings', 'notice')
