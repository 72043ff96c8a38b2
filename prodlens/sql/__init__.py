"""The SQL layer: derived tables exposed as views, and the labelled analytics queries."""
