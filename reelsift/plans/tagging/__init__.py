"""Question tagging: tag statistics, text features, classifiers and their evaluation."""
