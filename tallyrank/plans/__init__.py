"""End-to-end jobs. Each takes the Spark session and the folder of input tables."""
