"""Batch jobs over the country-by-year panel of water use."""
