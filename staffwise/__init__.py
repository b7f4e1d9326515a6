"""Workforce analytics on Spark: cleaning, reports and dashboard datasets for HR exports."""
