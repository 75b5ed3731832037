"""DataFrame-to-DataFrame operators: counting, ranking, participation, sketches, models."""
