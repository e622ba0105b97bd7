"""Models for missing-value imputation, outcome prediction and anomaly detection."""
