"""End-to-end plans that publish models and tables."""
