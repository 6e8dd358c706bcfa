"""Readers and writers for input tables, text files, output directories, updatable tables and models."""
