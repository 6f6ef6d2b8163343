"""Reading source tables, canonicalising them, and the versioned store for written tables."""
