"""Structured Streaming jobs over the sales feed and goods receipts."""
