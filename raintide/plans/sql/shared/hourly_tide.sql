-- Needs tide(tide_order, datahora, am).
SELECT date_trunc('hour', datahora) AS hour_start, arg_max_null(am, tide_order) AS am
FROM tide
GROUP BY ALL
