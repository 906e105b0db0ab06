"""Generic DataFrame operators that work with any table spec and have no hotel-specific logic."""
