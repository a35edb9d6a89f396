"""Account-level service reports on Spark, from seller requests to validated, published tables."""
