"""Models trained on historical data: classification, forecasting, recommendation and segmentation."""
