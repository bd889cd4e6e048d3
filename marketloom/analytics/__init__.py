"""Time series analytics on prices and macro series."""
