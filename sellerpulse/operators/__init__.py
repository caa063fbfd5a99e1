"""DataFrame operators: reports, point-in-time features, scoring, evaluation, portfolio views."""
