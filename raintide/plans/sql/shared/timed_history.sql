SELECT *, CAST(data || ' ' || hora_ref AS TIMESTAMP) AS hour_start FROM risk_history
