"""Models trained on historical shop data: segmentation, churn, spend, demand, recommendations and outliers."""
