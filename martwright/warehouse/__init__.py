"""The warehouse storage layer: table specs, catalog tables and views."""
