"""Statistical and machine learning models of rain, tide and risk."""
