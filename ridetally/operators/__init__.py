"""General-purpose DataFrame operators that keep tasks small even under heavy key skew."""
