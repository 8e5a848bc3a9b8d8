"""End-to-end jobs, one module per analysis.  Each job takes ``(spark, root)``, where
``root`` is the folder holding the input tables, and returns a lazy DataFrame."""
