"""Sentiment models: features, training, selection, storage and scoring."""
