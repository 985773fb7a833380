"""DataFrame operators: profiling, cleaning, features, models, metrics and keyed merges."""
