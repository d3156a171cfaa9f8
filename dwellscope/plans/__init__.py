"""Whole jobs: reports over a folder of tables, storage jobs and batch runs."""
