"""Import, prepare, label, explore and classify a song catalogue on Apache Spark."""
