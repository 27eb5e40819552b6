"""Version drift: which packages run in more than one version, and each version's share."""
