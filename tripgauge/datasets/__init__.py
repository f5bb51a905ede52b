"""Time-based splits, cross-validation folds and training data checks."""
