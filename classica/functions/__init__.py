"""Column helpers for vectors stored as array<double>; all built-in expressions."""

__all__ = [
    
    
]
