"""Readers and writers for raw tables, landed files, stored reports and the serving database."""
