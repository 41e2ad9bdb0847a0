"""DataFrame -> DataFrame jobs built from Spark's own operators."""
