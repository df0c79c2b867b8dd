"""Parse raw responses and messages into typed rows at a defined grain."""
