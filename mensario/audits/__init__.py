"""Read-only audits of a mirror's catalog, sources, builds, manifest and saved state."""
