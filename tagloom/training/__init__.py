"""Data-parallel training. Examples stay on the executors; only model-sized aggregates are transferred."""
