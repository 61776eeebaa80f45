"""End-to-end jobs. Each public job takes ``(spark, base)`` — a session and the folder
holding the source tables — and returns a DataFrame. Modules also hold, as
constants, SQL that states the same results independently of the Spark code."""
