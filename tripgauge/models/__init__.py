"""Trip duration models: training, tuning, evaluation, run tracking and the model registry."""
