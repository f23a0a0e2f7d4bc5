"""Models trained on event data: classification, clustering, forecasting and recommendations."""
