"""Column and window helpers shared by the operators: exact rounding, ratios, labels, frames and skew-safe ordered lookups."""
