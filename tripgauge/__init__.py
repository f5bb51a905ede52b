"""Trip data validation, duration prediction and model monitoring on Spark."""

__version__ = "0.1.0"
