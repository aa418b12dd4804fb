"""Where lines go: named files in an output folder."""

__all__ = []
