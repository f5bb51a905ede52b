"""Monitor the deployed model and the prediction service, and decide when to retrain."""
