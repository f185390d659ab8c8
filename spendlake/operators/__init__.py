"""Domain-agnostic DataFrame operators designed to handle key skew."""
