"""Trip-duration analytics on Spark: from monthly trip files to tuned, stored and scored models."""

__version__ = "0.1.0"
