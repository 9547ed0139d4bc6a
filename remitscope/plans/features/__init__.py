"""Feature engineering jobs: model contexts, encodings, baselines and drift."""
