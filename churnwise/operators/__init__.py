"""DataFrame-to-DataFrame operators: cleaning, sessions, labels, sampling, encoding, models and metrics."""
