"""Idempotent jobs that write to a warehouse. Each can be interrupted at any point and rerun."""
