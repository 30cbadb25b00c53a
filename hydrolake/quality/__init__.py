"""Data quality audits for the Bronze and Silver layers."""
