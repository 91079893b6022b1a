"""Readers, validators and writers of the stored tables."""
