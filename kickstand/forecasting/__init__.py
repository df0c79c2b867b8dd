"""Labelled examples, models and their evaluation."""
