"""DataFrame -> DataFrame operators: cleaning, features, ranking, reports, models."""
