"""Machine learning models trained on window statistics."""
