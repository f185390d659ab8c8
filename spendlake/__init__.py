"""Load, validate, transform and analyse public expense and tender records with Spark."""

__version__ = "0.1.0"
