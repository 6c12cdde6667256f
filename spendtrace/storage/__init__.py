"""Storage layer: overwritable tables, incremental batch tables, and scratch space."""
