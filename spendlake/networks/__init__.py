"""Supplier network analysis: entity resolution and co-bidding."""
