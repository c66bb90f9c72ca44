"""Spark jobs for ensembles of soil-weathering and carbon-removal simulations."""

__version__ = "0.1.0"
