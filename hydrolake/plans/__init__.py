"""Batch jobs that load, repair and publish the layers, and the daily pipeline that runs them."""
