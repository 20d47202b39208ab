"""Schema-validated readers for input tables, and storage for job outputs."""
