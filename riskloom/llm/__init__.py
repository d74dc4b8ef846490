"""Operators for building language-model training corpora from Spark tables."""
