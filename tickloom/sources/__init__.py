"""Readers for the raw feeds and the cleaned bar extracts used as job inputs."""
