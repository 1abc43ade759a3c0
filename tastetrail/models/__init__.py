"""Training, scoring and evaluation of recommendation and user segmentation models."""
