"""Investigation reports on companies, their relationships and fund flows."""
