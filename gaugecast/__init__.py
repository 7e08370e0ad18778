"""Extract, profile and forecast container metrics on Apache Spark."""
