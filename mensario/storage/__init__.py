"""A mirror's shared storage layer: build cache, repository, registry and scratch tables."""
