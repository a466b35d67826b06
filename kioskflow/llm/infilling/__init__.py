"""Fill-in-the-middle (FIM) transformations for training models on text infilling."""
