"""Readers for the inputs of the model and writers for its tables."""
