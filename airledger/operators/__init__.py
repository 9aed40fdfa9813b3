"""Storage-agnostic DataFrame-to-DataFrame operators."""
