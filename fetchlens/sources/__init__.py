"""Input readers, schemas and table storage."""
