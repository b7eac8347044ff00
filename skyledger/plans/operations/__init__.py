"""Analysis of daily operations: aircraft rotations, multi-leg itineraries and transfers."""
