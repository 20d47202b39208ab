"""Pricewright: retail price optimization as Spark jobs.

Computes demand curves, recommended prices and expected revenue from order lines, competitor prices
and costs. See the README for the jobs and ``operators`` for the underlying transformations.
"""

__version__ = "0.1.0"
