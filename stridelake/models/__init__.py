"""Statistical models for the benefit scheme: imputation, scoring, forecasting, segmentation and audit sampling.

Training data is aggregated to counts in Spark wherever possible, so the fitted models are small.
Predictions use native column expressions.
"""
