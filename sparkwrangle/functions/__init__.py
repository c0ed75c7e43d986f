"""Column functions built from Spark expressions: strings, dates and times, numbers and bits."""
