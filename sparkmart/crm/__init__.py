"""Build, validate, export and load CRM records from the shop models."""
