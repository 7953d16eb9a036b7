"""Batch jobs. Each reads raw or warehouse tables, writes its result to the warehouse and produces a report."""
