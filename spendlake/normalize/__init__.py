"""Normalize flat text records into typed entities with primary and foreign keys."""
