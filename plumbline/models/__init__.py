"""Regression models: input preparation, fitting, cross-validation and persistence."""
