"""Models for imputing missing directory values and clustering practices into peer groups."""
