"""Multi-step jobs over persisted source tables and their materialized join."""
