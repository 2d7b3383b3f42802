"""Typed readers for the raw inputs."""

from cadenza.sources.tables import read_input, read_inputs

__all__ = ["read_input", "read_inputs"]
