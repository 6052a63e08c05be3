"""Fitted transformations that vectorize text, categorical and numeric columns."""
