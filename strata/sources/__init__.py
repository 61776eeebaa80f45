"""Reading and writing tables: sources, bookmarks, layered storage and versioned tables."""
