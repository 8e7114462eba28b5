"""Multi-label text classification on Spark, from the raw corpus to served predictions."""

__version__ = "0.1.0"
