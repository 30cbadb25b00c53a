"""A Bronze, Silver and Gold lakehouse for water and sewage telemetry, built on Spark."""

__version__ = "0.1.0"
