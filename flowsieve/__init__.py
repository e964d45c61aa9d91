"""Detect attacks and anomalies in web access logs and network flows with Spark."""
