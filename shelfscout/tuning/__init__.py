"""Model training on labelled pairs. Spark aggregates statistics over all pairs; the driver holds only the model."""
