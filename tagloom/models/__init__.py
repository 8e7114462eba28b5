"""Tokenizers and classifiers: the array arithmetic that tasks apply to their batches of rows."""
