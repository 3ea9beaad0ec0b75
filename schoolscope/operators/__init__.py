"""DataFrame operators: models, dashboard figures, history, checks and more."""
