"""Jobs that train models on ratings or tags."""
