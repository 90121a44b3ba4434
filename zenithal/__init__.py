"""Spark jobs that turn star catalogues into map-ready sky layers."""

__version__ = "0.2.0"
