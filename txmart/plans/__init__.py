"""Scheduled jobs, each a sequence of steps on one warehouse, and their failure recovery drills."""
