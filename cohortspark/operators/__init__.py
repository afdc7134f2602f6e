"""DataFrame operators: cohort selection, event windows, aggregation, sampling,
evaluation, feature transformers and models."""
