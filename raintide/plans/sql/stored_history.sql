SELECT * FROM risk_history
