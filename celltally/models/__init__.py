"""Models trained on the archive: segmentation, forecasting, prediction and anomaly scoring."""
