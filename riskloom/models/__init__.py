"""Fraud model inputs, labels, training, evaluation and registry."""
