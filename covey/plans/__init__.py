"""End-to-end, dataset-specific jobs that chain operators and publish result tables."""
