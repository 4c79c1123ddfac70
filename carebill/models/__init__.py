"""Statistical models for risk scoring, forecasting, segmentation and outlier detection."""
