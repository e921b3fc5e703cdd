"""Training, tuning, persistence and explainability for the MLlib risk models."""
