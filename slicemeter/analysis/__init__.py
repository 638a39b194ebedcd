"""Reports on records and windows for tuning and monitoring a deployment."""
