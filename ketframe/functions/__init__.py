"""Column-expression helpers: complex arithmetic, bit masks, UTC calendar, text."""

from ketframe.functions import bits, complex, text, timeutil

__all__ = ["bits", "complex", "text", "timeutil"]
