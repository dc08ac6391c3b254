"""Reusable DataFrame operators over (key, month) panels."""
