"""ML jobs: fraud scoring and explanations, anomaly detection, user segmentation and forecasting."""
