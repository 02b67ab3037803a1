"""Utilities for computing exact results while keeping the data distributed."""
