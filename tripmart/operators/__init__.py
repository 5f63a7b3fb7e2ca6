"""Domain-agnostic DataFrame operators that keep work distributed under data skew."""
