"""Structured Streaming versions of the wallet-share results."""
