"""Reusable DataFrame building blocks: counted plays, account status, field rules, ids."""
