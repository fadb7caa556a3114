"""Fitted models as small arrays, and the arithmetic that tasks apply to one batch of rows."""
