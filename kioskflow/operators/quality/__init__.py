"""Data quality checks for incomplete or inconsistent inputs."""
