"""Column functions for parsing and normalizing messy spreadsheet text. All of them run in the JVM."""
