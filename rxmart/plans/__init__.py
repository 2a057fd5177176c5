"""Whole jobs assembled from the operators: territory sales, customer performance, monthly blend."""
