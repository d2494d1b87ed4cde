"""Presale (advance ticket sales) reports."""
