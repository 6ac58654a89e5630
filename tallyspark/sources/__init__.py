"""Explicit schemas and readers for the input tables and their JSON payloads."""
