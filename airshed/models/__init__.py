"""Features, chronological splits and regressors that estimate the air-quality index."""
