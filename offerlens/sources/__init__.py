"""Source table readers and utilities for storing and publishing results."""
