"""Jobs that modify a mirror: download, convert, publish, reconcile, prune and report."""
