"""DataFrame-to-DataFrame operators: cleaning, pairs, scoring, tags, ranking, evaluation, models."""
