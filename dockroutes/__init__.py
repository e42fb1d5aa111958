"""Route analytics for docked board-share systems, on Apache Spark."""

__version__ = "0.1.0"
