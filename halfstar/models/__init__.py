"""Rating prediction models, from a global mean baseline to a random forest."""
