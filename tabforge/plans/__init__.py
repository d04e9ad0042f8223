"""Ready-made jobs over the passenger tables.  Each job takes ``(spark, base)`` where ``base`` is the
folder holding the tables, reads them, composes operators and returns a DataFrame."""
