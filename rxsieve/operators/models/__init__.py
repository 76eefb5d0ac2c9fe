"""Training, saving and applying the isolation forest, the boosted classifier and their ensemble."""
