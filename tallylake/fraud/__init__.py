"""Rule-based fraud analysis: outliers, temporal patterns, graph analysis and audit tools."""
