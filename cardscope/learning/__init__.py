"""Cross-validated tree models on Spark MLlib, with hyperparameter tuning and ensembling."""
