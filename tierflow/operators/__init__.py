"""Generic ``DataFrame -> DataFrame`` transformations, independent of table names and paths."""
