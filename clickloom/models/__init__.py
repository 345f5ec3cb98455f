"""Models trained on clickstream data: propensity, segmentation, recommendations and forecasting."""
