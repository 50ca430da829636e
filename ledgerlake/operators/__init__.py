"""DataFrame -> DataFrame operators: lineage, validation, cleaning, keys, dimensions, facts."""
