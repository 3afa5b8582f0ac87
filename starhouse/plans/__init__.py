"""Warehouse builders, refresh jobs and reports over the raw inputs."""
