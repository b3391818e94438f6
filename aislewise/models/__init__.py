"""Scoring, baseline, forecasting and member segmentation models trained on warehouse data."""
