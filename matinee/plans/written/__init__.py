"""Jobs for text reviews with a sentiment label: 0 is negative and 1 is positive."""
