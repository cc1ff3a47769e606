"""Payment reports: source overviews, trends, customers, merchants and sketch-based estimates."""
