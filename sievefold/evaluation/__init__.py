"""Validation, hyperparameter tuning and model explanation for any learner on a `TrainingSet`."""
