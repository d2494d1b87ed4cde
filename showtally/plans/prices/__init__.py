"""Ticket prices at own and rival cinemas."""
