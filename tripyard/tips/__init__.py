"""Linear regression for tips: features, training, tuning, evaluation, explanation and serving."""
