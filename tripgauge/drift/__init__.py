"""Drift detection: the training baseline and statistical checks of new trips against it."""
