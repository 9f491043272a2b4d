"""Models trained with Spark on the help desk's mail filing and reply history."""
