"""Usage analytics for mobile networks, as Spark batch and streaming jobs."""

__version__ = "0.2.0"
