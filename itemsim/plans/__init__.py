"""End-to-end batch jobs that read input paths and write an output folder or update a table.

The output folder must not already exist, and is published only once it is fully written.
"""
