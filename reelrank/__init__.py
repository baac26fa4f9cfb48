"""Movie charts, similar-movie search and personalized recommendations as Spark jobs."""

__version__ = "0.1.0"
