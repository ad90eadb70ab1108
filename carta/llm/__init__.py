"""Text operators for building language-model training data from document tables."""
