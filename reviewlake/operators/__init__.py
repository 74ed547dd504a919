"""DataFrame -> DataFrame operators of the review layers, metrics and models."""
