"""Batch jobs that write results to storage. Each can be interrupted at any point and safely rerun."""
