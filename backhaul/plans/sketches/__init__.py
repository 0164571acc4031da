"""Approximations and samples that are cheaper than exact or full-dataset computations."""
