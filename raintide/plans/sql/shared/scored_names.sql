SELECT nome FROM gauges WHERE scored
