"""Column expressions composed of Spark built-ins, independent of the session time zone and ANSI mode."""
