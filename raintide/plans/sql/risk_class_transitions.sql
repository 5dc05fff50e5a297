-- uses: transitions
SELECT * FROM transitions
