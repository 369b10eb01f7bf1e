"""Relational building blocks: sale lines, reference-date windows, seller features and labels, reports."""
