"""Classifiers that fit multiple models in shared passes over the training data."""
