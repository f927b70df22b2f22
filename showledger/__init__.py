"""Spark pipelines for cleaning, auditing and reporting on a catalog of films and series."""

__version__ = "0.1.0"
