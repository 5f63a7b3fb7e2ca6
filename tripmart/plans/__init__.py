"""Lazy DataFrame plans for the trip model: cleaning, row-level rules, dimensions and facts."""
