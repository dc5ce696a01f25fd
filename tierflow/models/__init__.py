"""Payment models for fraud scoring, anomaly detection, segmentation and forecasting."""
