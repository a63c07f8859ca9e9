"""Fitted models: unit line fit, imputation, anomaly detection, segmentation and propensity."""
