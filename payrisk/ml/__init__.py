"""Training data preparation, MLlib classifier training, evaluation and model versioning."""
