"""Enrich flights with airport, airline and aircraft reference data, including point-in-time joins."""
