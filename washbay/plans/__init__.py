"""Declarative cleaning plans: JSON-serialisable steps validated against a schema, then run."""
