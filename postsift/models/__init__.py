"""Learned models over post text."""
