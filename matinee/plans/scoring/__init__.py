"""Batch recommendations, scoring and evaluation with the pretrained factor model."""
