"""DataFrame operators: stateless projections and filters, fitted transforms,
splits, profiles, evaluation metrics, drift tests, training and scoring."""
