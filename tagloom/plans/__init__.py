"""Batch jobs from input paths to output folders, composed of the operators."""
