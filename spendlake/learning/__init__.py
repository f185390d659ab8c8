"""Models for classification, forecasting, clustering, outlier detection, record linkage and topic modeling."""
