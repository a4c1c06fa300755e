"""Models trained on the fact table: trip prediction, forecasting, clustering and anomaly detection."""
