"""Prediction requests and responses, the prediction log and delayed ground-truth feedback."""
