"""DataFrame operators: parsing, features, model, evaluation, metrics table."""
