"""Operators: functions from DataFrame to DataFrame that compose with ``df.transform``."""
