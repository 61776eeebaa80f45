"""DataFrame-to-DataFrame transforms. Column names are parameters where source
tables come in several layouts; reading and writing stay outside."""
