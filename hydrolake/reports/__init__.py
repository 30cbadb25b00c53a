"""Operational reports over Silver, per operating unit and per meter."""
