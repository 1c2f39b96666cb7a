"""User analysis jobs: rating history, rating tendency and coordinated activity detection."""
