"""Training, persistence and inference for text models on Spark."""
