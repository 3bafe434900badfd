"""DataFrame operators: rates, evidence, profiles, sampling, neighbours, models, metrics, images."""
