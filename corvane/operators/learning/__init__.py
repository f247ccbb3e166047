"""Text classifiers and model-agnostic evaluation metrics."""
