"""Extracts for analysts and downstream systems, built by applying table operators to the feed."""
