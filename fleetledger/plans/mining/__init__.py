"""Pattern mining on the current fleet's installed packages: bundles, peers, roles and anomalies."""
