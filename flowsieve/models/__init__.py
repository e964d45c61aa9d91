"""Training and scoring of the anomaly detection model and the attack classifier on Spark."""
