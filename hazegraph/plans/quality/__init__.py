"""Data cleaning for readings and anomaly detection for stations and sensors."""
