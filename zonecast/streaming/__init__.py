"""Event publishing and Structured Streaming windowed demand counts."""
