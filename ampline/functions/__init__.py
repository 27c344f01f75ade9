"""Column functions: wire formats, units, calendar fields and text."""
