"""The over/under model: features, training, scoring, evaluation and experiments."""
