"""Training, tuning and ensembling classifiers for the three risk classes."""
