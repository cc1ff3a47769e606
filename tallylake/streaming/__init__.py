"""The streaming pipeline: jobs that publish and consume payment messages."""
