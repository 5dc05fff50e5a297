SELECT *, 1 AS tide_no FROM risk_history
