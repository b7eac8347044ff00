"""Loading, updating and reconciling the stored airports, flights and routes."""
