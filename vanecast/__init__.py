"""Weather observations, forecast verification, blending and alerting as Spark jobs."""

__version__ = "0.1.0"
