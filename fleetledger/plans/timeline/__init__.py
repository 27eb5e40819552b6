"""Fleet history reports: changes between snapshots, server churn and trends."""
