"""Convert entity tables to nested documents and JSON Lines collections."""
