"""Read-only reports over the silver calls, the fact table and the marts."""
