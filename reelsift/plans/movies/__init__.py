"""Movie recommendation jobs: ratings preparation, three recommenders, and their evaluation."""
