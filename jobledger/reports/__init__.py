"""Read-only analyses of snapshots, crawls, messages and the stored tables."""
