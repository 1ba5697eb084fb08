"""Sources: the project's tables, raw dump files and staged CSV files."""
