"""Preparing text, pages, embeddings and conversations as training data, as Spark jobs."""
