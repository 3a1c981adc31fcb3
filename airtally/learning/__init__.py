"""Models trained on the staged tables: churn prediction, segmentation, forecasting, outlier detection and imputation."""
