"""Rows as keyed topic messages and the streaming writers that publish them."""
