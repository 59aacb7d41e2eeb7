"""Where data comes from: the table catalog, landed files and the bronze load."""
