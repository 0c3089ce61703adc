"""Generic, skew-resistant DataFrame operators that do not require all of a key's rows to fit in one task."""
