"""Baseline regression, classification and clustering on MLlib."""
