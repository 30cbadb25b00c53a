"""Column expressions shared by all jobs: JSON decoding, UTC date handling and exact arithmetic."""
