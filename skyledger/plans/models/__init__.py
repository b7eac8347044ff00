"""Statistical models of flight duration, delays and demand."""
