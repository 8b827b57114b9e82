"""Training, persistence, scoring and explainability for next-bar classifiers."""
