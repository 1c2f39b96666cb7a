"""Single-pass approximate aggregations using fixed-size, mergeable sketches."""
