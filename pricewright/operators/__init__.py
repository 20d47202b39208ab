"""Pricing logic implemented as DataFrame transformations."""
