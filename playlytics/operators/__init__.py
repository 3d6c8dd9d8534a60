"""Reusable relational operators built from Spark's built-in expressions."""
from playlytics.operators.scalars import attach_scalars

__all__ = [
    "attach_scalars",
]
