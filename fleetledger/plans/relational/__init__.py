"""The normalised inventory: servers, package names, builds, a server-to-build link table and a run log."""
