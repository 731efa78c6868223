"""Road geometry and spatial joins."""
