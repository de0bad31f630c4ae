"""Models trained on tick history: forecasting, market regimes and anomaly detection."""
