"""Reading tables, parsing delivered CSV lines, and writing or publishing tables."""
