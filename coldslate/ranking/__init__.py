"""Click rankers: settings, checkpoints, scoring, training and recommendations."""
