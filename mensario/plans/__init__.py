"""Run planning: options, per-month upload decisions and upload limits."""
