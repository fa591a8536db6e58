"""Storage layer: input tables, the landing folder, warehouse tables and scratch space."""
