"""Readers and writers: landing CSV files, the warehouse tables and published marts."""
