"""Bike dock readings: parsing, quarantine and batch reports."""
