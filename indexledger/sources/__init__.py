"""Readers and writers: input tables, stored pages, raw stores and catalog tables."""
