"""Tests for the library. All rows that the tests generate are synthetic."""
