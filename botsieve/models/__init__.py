"""Models of request behaviour, fitted and applied with Spark ML."""
