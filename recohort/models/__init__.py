"""Models fitted on Spark for prediction, segmentation, forecasting and channel attribution."""
