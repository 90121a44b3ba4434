"""Magnitude and flux expressions. Brightness order is ascending magnitude (nulls last), then `hip`."""

from zenithal.functions.formulas import INFINITY

BRIGHTNESS_ORDER = [f"coalesce(magnitude, {INFINITY})", "hip"]

# Composite sort key for brightness order, for use in `min` and comparisons.
BRIGHTNESS_KEY = f"struct(coalesce(magnitude, {INFINITY}) AS magnitude, hip)"

# Flux relative to a star of magnitude 0.
FLUX = "pow(10, -0.4D * magnitude)"


def flux_to_magnitude(flux: str) -> str:
    """Return SQL that converts relative flux to magnitude."""
    return f"-2.5D * log10({flux})"
