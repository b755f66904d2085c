"""Whole reports and jobs assembled from the operators."""
