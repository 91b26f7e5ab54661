"""Training, scoring, tuning and explaining the detectors."""
