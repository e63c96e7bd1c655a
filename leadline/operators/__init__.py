"""Reusable relational operators: key resolution, joins, rollups and transforms."""
