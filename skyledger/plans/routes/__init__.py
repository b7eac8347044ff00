"""Route statistics: durations, carriers, delays and aircraft."""
