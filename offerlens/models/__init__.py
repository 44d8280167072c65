"""Classifier training, validation, tuning and persistence. Every fit runs as a distributed MLlib job."""
