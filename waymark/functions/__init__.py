"""Column expressions for tags, coordinates, id lists and text."""
