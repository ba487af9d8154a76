"""Segmentation, imputation, forecasting, recommendations and anomaly detection from past sales."""
