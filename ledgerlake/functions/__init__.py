"""Column expressions (parsing, text, calendar) built only from Spark built-ins."""
