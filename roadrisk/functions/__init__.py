"""Column expressions: route IDs, severity flags, string sets, crash model, gamma quantiles."""
