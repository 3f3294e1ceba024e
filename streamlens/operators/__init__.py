"""Relational building blocks: windows, rankings, joins, running totals, state."""
