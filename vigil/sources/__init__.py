"""Readers for the monitoring tables and the files the case system sends back."""
