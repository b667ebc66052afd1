"""Readers for landing directories, message topics and recorded feeds."""
